"""The tree of conversation prefixes: what many conversations share, and what that would save.

A node stands for a distinct sequence of first turns; its members are the
conversations that start with it.  Most prefixes belong to one conversation only, and
these need not be compared with others.  A count-min sketch of all prefixes tells
them apart: it never counts too low, so a prefix that it counts once is one of a
kind, and so are all longer ones of that conversation.  Only the rest, which may
be shared, are grouped by a shuffle.

A node is named by its smallest member, its owner.  Each conversation owns its
nodes from some depth on, as longer prefixes have fewer members.  So what a whole
subtree adds up to is a plain sum over the members of its top, and the tree
needs no walk from level to level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.workspace import materialize

KEY_BYTES = 16
#: Rows of the sketch, and how many of its cells are merged as one piece.
SKETCH_ROWS, PIECE_CELLS = 3, 1 << 16
#: Conversation ids that are put together as text at a time.
ID_RANGE = 8192


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of role and text, for rows of conv_id, turn, role and text.

    Turns without a number come first; equal numbers are ordered by role and text.
    Null roles and texts count as empty.  Rows without conv_id are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = F.sort_array(F.collect_list(turn))
    return turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(
        F.transform(in_order, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """``path``: the keys of a conversation's prefixes one after another; ``upto``: characters up to each depth, from 0."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, upto = [], []
            for turns in batch.column("turns").to_pylist():
                prefix, keys = hashlib.blake2b(digest_size=KEY_BYTES), []
                for turn in turns or []:
                    role, text = turn["role"].encode(), turn["text"].encode()
                    prefix.update(b"%d:%b%d:%b" % (len(role), role, len(text), text))
                    keys.append(prefix.digest())
                paths.append(b"".join(keys))
                upto.append(list(accumulate((len(turn["text"]) for turn in turns or []), initial=0)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(upto, pa.list_(pa.int64()))],
                ["conv_id", "path", "upto"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.select("conv_id", "turns").mapInArrow(digest, f"conv_id {kind}, path binary, upto array<bigint>")


def _cells(path: bytes, width: int) -> np.ndarray:
    """The cells that count each prefix of a path: one column per prefix, one row per row of the sketch."""
    a, b = np.frombuffer(path, dtype="<u8").reshape(-1, 2).T
    return np.stack([(a + np.uint64(row) * b) % np.uint64(width) + np.uint64(row * width) for row in range(SKETCH_ROWS)]).astype(np.int64)


def busy_cells(paths: DataFrame, width: int) -> np.ndarray:
    """Which cells of the sketch count more than one prefix.

    Each task counts what it reads, up to 2; the counts are then added up piece by piece.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SKETCH_ROWS * width, dtype=np.uint8)
        for batch in batches:
            cells, times = np.unique(_cells(b"".join(batch["path"]), width), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + times, 2)
        pieces = np.split(counts, range(PIECE_CELLS, len(counts), PIECE_CELLS))
        for i, piece in enumerate(pieces):
            if piece.any():
                yield pd.DataFrame({"piece": [i], "counts": [piece.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["piece"], batch["counts"], strict=True):
                counts = np.frombuffer(counts, dtype=np.uint8)
                total[i] = np.minimum(total.get(i, 0) + counts, 2).astype(np.uint8)
        for i, counts in total.items():
            yield pd.DataFrame({"piece": [i], "busy": [np.packbits(counts > 1).tobytes()]})

    counted = paths.select("path").mapInPandas(count, "piece int, counts binary")
    busy = np.zeros(SKETCH_ROWS * width, dtype=bool)
    # The sketch has a fixed size, whatever the number of conversations.
    for row in counted.repartition("piece").mapInPandas(add, "piece int, busy binary").collect():
        bits = np.unpackbits(np.frombuffer(row["busy"], dtype=np.uint8))
        start = row["piece"] * PIECE_CELLS
        busy[start:start + PIECE_CELLS] = bits[:len(busy) - start]
    return busy


def _screen(paths: DataFrame, most_width: int) -> DataFrame:
    """``paths`` with ``shared``, the greatest depth at which a conversation may have company, and ``depth``, its own."""
    turns = paths.agg(F.sum(F.size("upto") - 1)).first()[0] or 1
    width = min(most_width, 1 << (4 * turns).bit_length())
    busy = paths.sparkSession.sparkContext.broadcast(np.packbits(busy_cells(paths, width)))

    @F.pandas_udf("int")
    def shared(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bits = np.unpackbits(busy.value).astype(bool)
        for batch in batches:
            several = bits[_cells(b"".join(batch), width)].all(axis=0)
            length = batch.map(len).to_numpy() // KEY_BYTES
            first = np.cumsum(length) - length
            alone = np.append(np.flatnonzero(~several), len(several))  # the first at or after a path's start ends it
            yield pd.Series(np.minimum(alone[np.searchsorted(alone, first)] - first, length).astype("int32"))

    return paths.withColumns({"shared": shared("path"), "depth": F.size("upto") - 1})


def _key(depth: Column) -> Column:
    """The key of a conversation's prefix; that of no turns is empty."""
    return F.when(depth > 0, F.substring("path", (depth - 1) * KEY_BYTES + 1, KEY_BYTES)).otherwise(F.lit(b""))


def _digest_ends(ends: DataFrame) -> DataFrame:
    """For each ``key``, the SHA-256 digest of its conversation ids in ascending order, joined by commas.

    The ids are put together in ranges and then hashed as a stream, so that no group must fit in memory.
    """
    parts = ends.groupBy("key", (F.col("conv_id") - F.pmod("conv_id", F.lit(ID_RANGE))).alias("id_range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch["key"], batch["ids"], strict=True):
                if at != key:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = at, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if state:
            yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "ends_sha256"])

    return parts.repartition("key").sortWithinPartitions("key", "id_range").select("key", "ids").mapInPandas(
        digest, "key binary, ends_sha256 string")


def prefix_tree(conversations: DataFrame, most_width: int = 1 << 24) -> DataFrame:
    """All nodes of the prefix tree of ``conversations`` (conv_id, an integer and each once, and turns).

    Returns per node its smallest member ``conv_id``, ``depth``, ``parent_conv_id``,
    the numbers of members, children, and leaves below it, the characters saved by
    storing shared turns once within its subtree, and a digest of the
    conversations that end at it.  No conversations give no nodes.

    ``most_width`` bounds the sketch.  With many more prefixes than that, more of
    them are grouped by a shuffle; the result is the same.
    """
    paths = materialize(_screen(materialize(_paths(conversations), "conversation-paths"), most_width), "screened-paths")

    def along(table: DataFrame, *columns: Column) -> DataFrame:
        """One row for each prefix that may be shared: ``at``, its depth, and ``key``."""
        rows = table.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("shared"))))
        return rows.select("at", _key(F.col("at")).alias("key"), *columns)

    nodes = materialize(
        along(paths, F.col("conv_id"), F.col("depth")).groupBy("key", "at").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            F.sum((F.col("at") == F.col("depth")).cast("long")).alias("n_ends")),
        "shared-prefixes",
    )
    childless = F.struct("at", (F.col("n_ends") == F.col("n_convs")).alias("childless"))
    owners = nodes.groupBy("conv_id").agg(F.min("at").alias("top"), F.max(childless)["childless"].alias("childless"))
    owned = materialize(
        paths.join(owners, "conv_id", "left").select(
            *paths.columns,
            F.coalesce("top", F.col("shared") + 1).alias("top"),  # the depth from which on its nodes are its own
            ((F.col("shared") < F.col("depth")) | F.coalesce("childless", F.lit(False))).alias("has_leaf")),
        "owned-prefixes",
    )
    parents = owned.filter("top between 1 and depth").select(
        F.col("conv_id").alias("owner"), "top", _key(F.col("top") - 1).alias("key"),
    ).join(nodes.select("key", F.col("conv_id").alias("above")), "key").select("owner", "top", "above")
    parents = materialize(parents, "prefix-parents")

    # A member stores again what it doesn't own, from the node's own turn on.
    saved = F.get("upto", F.col("top") - 1) - F.get("upto", F.greatest(F.col("at") - 1, F.lit(0)))
    sums = along(
        owned,
        (F.col("at") + 1).between(F.col("top"), F.col("depth")).cast("long").alias("children"),
        F.col("has_leaf").cast("long").alias("leaf"),
        F.when(F.col("at") < F.col("top"), saved).otherwise(0).alias("saved"),
    ).groupBy("key").agg(
        F.sum("children").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = _digest_ends(owned.filter("shared = depth").select(_key(F.col("depth")).alias("key"), "conv_id"))

    none = F.sha2(F.lit(""), 256)
    parent = F.when(F.col("at") == F.col("top"), F.col("above")).when(F.col("at") > 0, F.col("conv_id"))
    columns = [
        "conv_id", F.col("at").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", "ends_sha256",
    ]
    shared = (
        nodes.join(sums, "key").join(ends, "key", "left")
        .join(parents, (F.col("owner") == F.col("conv_id")) & (F.col("top") == F.col("at")), "left")
        .withColumns({"parent_conv_id": F.coalesce("above", F.when(F.col("at") > 0, F.col("conv_id"))),
                      "ends_sha256": F.coalesce("ends_sha256", none)})
    )
    alone = (
        owned.filter("shared < depth").join(parents.select(F.col("owner").alias("conv_id"), "above"), "conv_id", "left")
        .withColumn("at", F.explode(F.sequence(F.col("shared") + 1, F.col("depth"))))
        .withColumns({
            "parent_conv_id": parent, "n_convs": F.lit(1).cast("long"), "n_leaves": F.lit(1).cast("long"),
            "n_children": (F.col("at") < F.col("depth")).cast("long"), "saved_tokens": F.lit(0).cast("long"),
            "ends_sha256": F.when(F.col("at") == F.col("depth"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(none)})
    )
    return shared.select(*columns).union(alone.select(*columns))
