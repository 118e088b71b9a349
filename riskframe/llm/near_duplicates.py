"""Find documents that share most of their word shingles, and group them.

Texts are sets of shingles, runs of five words; two are linked if their sets'
Jaccard similarity reaches the threshold.  Only different sets are compared:
documents with equal sets are copies, and one stands for all.

Candidates come from a chosen-path join.  Each set is sampled by the smallest of
its shingles under several hash functions; two sets of similarity s share each
sampled shingle with probability s.  A run of the join splits the sets into
buckets by one sampled shingle, and buckets that are still large by two further
ones, and compares the sets of small buckets with each other.  Runs with other
samples are added until a pair at the threshold is missed with less than a stated
probability.  A bucket that stays large holds texts that are alike in earnest;
it is cut into blocks, and each pair of blocks is compared by itself.

Comparing samples only tells which sets may be linked.  Those that hang
together are then gathered and compared exactly, again in pairs of blocks.  Links
are counted where they are found, and only a spanning set of them leaves a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_groups
from riskframe.workspace import materialize

SHINGLE = 5
#: Sampled shingles to estimate similarity by, kept as 16-bit values.
COMPARED = 64
#: Pairs whose samples agree less often than the threshold minus this (five standard deviations) are not linked.
SLACK = 0.25
_WORD_CHARACTER = np.zeros(256, dtype=np.uint64)
_WORD_CHARACTER[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = 1
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread differences over all bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the runs of five words; a shorter text is one run, one without words none.

    Words are runs of letters and digits in lower case; characters beyond ASCII
    count as letters.
    """
    data = np.frombuffer((text or "").lower().encode(), dtype=np.uint8)
    inside = np.concatenate([[0], _WORD_CHARACTER[data], [0]]).astype(np.int8)
    starts, ends = np.flatnonzero(np.diff(inside) > 0), np.flatnonzero(np.diff(inside) < 0)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # A word is a number in a base; from running sums, less what comes before and moved to the front.
    powers = np.cumprod(np.full(len(data), _BASE, dtype=np.uint64))
    back = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((data + np.uint64(1)) * powers)])
    words = _mix((sums[ends] - sums[starts]) * back[starts])
    size = min(SHINGLE, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = _mix(runs + words[i: i + len(runs)])
    return np.unique(runs)


def _samples(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest shingle under each of ``count`` hash functions."""
    factors = np.random.default_rng(1).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return np.array([(shingles * factor).min() for factor in factors], dtype=np.uint64)


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has shared a bucket with probability ``recall``.

    A pair stays together in a split by two shingles with probability 1 - (1 - s q)^2,
    where q is that of all further splits; q is where this repeats itself.
    """
    further = 1.0
    for _ in range(100):
        further = 1 - (1 - threshold * further) ** 2
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold * further))


def _table(rows: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in rows.values()], list(rows))


def sketch_documents(documents: DataFrame, runs: int) -> DataFrame:
    """Per document with an id: its set's size, two hashes that name the set, and the samples."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, splits, samples = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                names.append((shingles.sum(dtype=np.uint64), _mix(shingles).sum(dtype=np.uint64)))
                smallest = _samples(shingles, runs + COMPARED) if len(shingles) else np.empty(0, np.uint64)
                splits.append(smallest[:runs].astype(np.int64))
                samples.append((smallest[runs:] >> np.uint64(40)).astype(np.uint16).tobytes())
            names = np.array(names, dtype=np.uint64).astype(np.int64).reshape(-1, 2)
            yield _table({
                "doc_id": (batch.column("doc_id"), pa.int64()), "shingles": (sizes, pa.int64()),
                "set_a": (names[:, 0], pa.int64()), "set_b": (names[:, 1], pa.int64()),
                "splits": (splits, pa.list_(pa.int64())), "samples": (samples, pa.binary()),
            })

    return documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull()).mapInArrow(
        sketch, "doc_id long, shingles long, set_a long, set_b long, splits array<long>, samples binary")


def in_block_pairs(members: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Members once for each pair of blocks of their group that they take part in.

    ``unit`` names the pair and ``block`` the member's own; ``alone`` tells that the
    pair is a block with itself.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (
        members.withColumn("blocks", blocks.cast("int")).withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("unit", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("alone", F.col("block") == F.col("other"))
        .drop("other", "blocks")
    )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal ``unit`` from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        units = batch.column("unit").to_numpy()
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(units)) + 1).tolist(), len(units)]):
            if a < b:
                if held and held[0].column("unit")[0].as_py() != units[a]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _spanning(count: int, linked_to: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what is linked; each member is compared with those not reached yet."""
    left, links = np.arange(count), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            member = queue.pop()
            near = linked_to(member, left)
            links += [(member, other) for other in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return links


def _possible_links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches):
        ids = group.column("doc_id").to_numpy()
        samples = np.frombuffer(b"".join(group.column("samples").to_pylist()), dtype=np.uint16).reshape(len(ids), -1)
        links = _spanning(len(ids), lambda i, left: (samples[left] == samples[i]).mean(axis=1) >= threshold - SLACK)
        if links:
            a, b = np.array(links).T
            yield _table({"a": (ids[a], pa.int64()), "b": (ids[b], pa.int64())})


def possible_links(sets: DataFrame, threshold: float, small: int, levels: int) -> DataFrame:
    """Pairs (a, b) that connect all sets which may be linked, by the chosen-path join."""
    split = F.posexplode("splits").alias("run", "value")
    members = materialize(
        sets.select("doc_id", split).select("doc_id", F.xxhash64("run", "value").alias("path")), "paths")
    compared = []
    for level in range(levels + 1):
        sizes = materialize(members.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1"), "bucket-sizes")
        members = members.join(sizes, "path")
        last = level == levels or sizes.filter(F.col("size") > small).isEmpty()
        compared.append(members if last else members.filter(F.col("size") <= small))
        if last:
            break

        def sample(i: int) -> Column:
            # Two bytes of the samples at a place that depends on the bucket.
            place = F.pmod(F.xxhash64("path", F.lit(i)), F.lit(COMPARED)).cast("int") * 2 + 1
            return F.xxhash64("path", F.lit(i), F.substring("samples", place, F.lit(2)))

        members = materialize(
            members.filter(F.col("size") > small).join(sets.select("doc_id", "samples"), "doc_id")
            .select("doc_id", F.explode(F.array(sample(2 * level), sample(2 * level + 1))).alias("path")),
            "paths",
        )
    buckets = compared[0]
    for more in compared[1:]:
        buckets = buckets.union(more)
    units = in_block_pairs(materialize(buckets, "buckets"), "path", F.ceil(F.col("size") / small))
    return (
        units.join(sets.select("doc_id", "samples"), "doc_id").select("unit", "doc_id", "samples")
        .repartition("unit").sortWithinPartitions("unit")
        .mapInArrow(lambda batches: _possible_links(batches, threshold), "a long, b long")
    )


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1)[code] - 1  # those in one set only are never shared
    row, column = row[times[code] > 1], column[times[code] > 1]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        holds = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - first)), dtype=np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        shared += holds @ holds.T
    return shared


def _exact_links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches):
        ids, copies = group.column("doc_id").to_numpy(), group.column("copies").to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group.column("set").to_pylist()]
        sizes, block = np.array([len(s) for s in sets]), group.column("block").to_numpy()
        shared = _shared(sets)
        linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        if group.column("alone")[0].as_py():
            np.fill_diagonal(linked, False)
        else:
            linked &= block[:, None] != block[None, :]
        links = _spanning(len(ids), lambda i, left: linked[i][left])
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        yield _table({
            "doc_id": (np.concatenate([ids, ids[b]]), pa.int64()),
            "links": (np.concatenate([linked @ copies, np.zeros(len(b), np.int64)]), pa.int64()),
            "linked_to": (np.concatenate([ids, ids[a]]), pa.int64()),
        })


def exact_links(documents: DataFrame, members: DataFrame, threshold: float, rows: int, shingles: int) -> DataFrame:
    """Links of ``members`` (doc_id, group, shingles, copies) within their group.

    Returns rows (doc_id, links, linked_to), whose links add up to a member's number.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py()).tobytes() for text in batch.column("text")]
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(found, pa.binary())], [*kept, "set"])

    sizes = materialize(
        members.groupBy("group").agg(F.count("*").alias("members"), F.sum("shingles").alias("total")), "group-sizes")
    blocks = F.greatest(F.ceil(F.col("members") / rows), F.ceil(F.col("total") / shingles))
    placed = materialize(members.join(sizes, "group").select("doc_id", "group", "copies", blocks.alias("blocks")), "members")
    # Of rows with one id, any has the text that stands for the set or a copy of its id.
    texts = documents.select("doc_id", "text").join(placed, "doc_id").mapInArrow(
        sets, "doc_id long, group long, copies long, blocks long, set binary")
    return (
        in_block_pairs(texts, "group", F.col("blocks"))
        .repartition("unit").sortWithinPartitions("unit")
        .mapInArrow(lambda batches: _exact_links(batches, threshold), "doc_id long, links long, linked_to long")
    )


def group_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, recall: float = 0.9999, small: int = 2048, levels: int = 2,
    block_rows: int = 1024, block_shingles: int = 1_000_000,
) -> DataFrame:
    """Per document: its group, the copy that stands for it, and its number of links.

    ``class_id`` is the smallest doc_id that the document is connected to by links
    or copies, its own if there is none; ``copy_of`` is the smallest doc_id with
    the same shingles.  ``n_links`` counts all other documents that are similar
    enough, copies included.  Null, empty and wordless texts are copies of each
    other only if both have no words; they are not linked to others.  Rows without
    doc_id are left out.  Ids are taken to be unique.
    """
    sketches = materialize(sketch_documents(documents, runs_needed(threshold, recall)), "sketches")
    sets = materialize(
        sketches.groupBy("set_a", "set_b").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("shingles").alias("shingles"),
            F.first("splits").alias("splits"), F.first("samples").alias("samples")),
        "shingle-sets",
    )
    possible = connected_groups(possible_links(sets.filter("shingles > 0"), threshold, small, levels))
    members = possible.withColumnRenamed("node", "doc_id").join(sets.select("doc_id", "copies", "shingles"), "doc_id")
    found = materialize(exact_links(documents, materialize(members, "possible-members"), threshold, block_rows, block_shingles), "links")
    groups = connected_groups(found.select(F.col("doc_id").alias("a"), F.col("linked_to").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links")).join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    per_set = materialize(
        sets.select("set_a", "set_b", "doc_id", "copies").join(links, "doc_id", "left").select(
            "set_a", "set_b", F.col("doc_id").alias("copy_of"), F.coalesce("group", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "linked-sets",
    )
    return sketches.select("doc_id", "set_a", "set_b").join(per_set, ["set_a", "set_b"]).select(
        "doc_id", "class_id", "copy_of", "n_links")


def drop_near_duplicates(documents: DataFrame, **settings: float) -> DataFrame:
    """``documents`` with one of each group, that with the smallest doc_id; rows without id stay."""
    dropped = group_near_duplicates(documents, **settings).filter("doc_id <> class_id").select("doc_id")
    return documents.join(materialize(dropped, "near-duplicates"), "doc_id", "left_anti").select(documents.columns)
