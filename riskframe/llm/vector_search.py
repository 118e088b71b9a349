"""Exact search for the vectors with the highest inner products.

Queries and data are both indexed by cover trees: a node has a centre and a
covering radius within which all its vectors lie.  For two nodes this bounds
every inner product between them::

    q.x <= c.d + radius_q |d| + radius_d |c| + radius_q radius_d

A pair of nodes is skipped if that is less than the worst k-th score that any
query of the group has so far.

The top level of the trees is shared by all tasks: a few centres, spread over a
bounded sample of the data.  Each vector belongs to its nearest centre, and the
vectors of a centre are cut into blocks.  A first pass searches each query's own
centre, which gives every group a k-th score to beat; a second one searches the
blocks of all other centres that can still beat it.  Within a pair of
blocks the search goes down both trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.workspace import materialize

RESULT = "query_id long, vec_id long, score long"
#: Whole numbers up to here are exact in double precision.
EXACT = 2**53
LOWEST_SCORE = -(2**63)


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray, leaf: int = 256, shrink: float = 0.6) -> Node:
    """A node over ``rows``; its children cover them with balls of a smaller radius."""
    centre = vectors[rows].mean(axis=0)
    distance = np.linalg.norm(vectors[rows] - centre, axis=1)
    node = Node(rows, centre, float(distance.max()))
    if len(rows) <= leaf or not node.radius:
        return node
    left, parts = rows, []
    while len(left):
        near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= node.radius * shrink
        parts.append(left[near])
        left = left[~near]
        if len(parts) > 2 * len(rows) // leaf + 2:
            return node  # the vectors lie too evenly for smaller balls to separate them
    if len(parts) > 1:
        node.children = [cover_tree(vectors, part, leaf, shrink) for part in parts]
    return node


def highest_product(a: Node, b: Node) -> float:
    """No inner product of a vector in ``a`` and one in ``b`` is higher."""
    return float(
        a.centre @ b.centre + a.radius * np.linalg.norm(b.centre)
        + b.radius * np.linalg.norm(a.centre) + a.radius * b.radius
    )


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores of each query's k best rows (as far as there are any) and the rows' positions.

    ``ids`` are sorted, so that of equal scores the smaller id comes first.  A
    query's own id is no result.
    """
    n, width = len(ids), k
    places = np.full((len(queries), width), n)
    scores = np.full((len(queries), width), LOWEST_SCORE, dtype=np.int64)
    # No product or partial sum is greater than this.
    highest = float(np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max())
    one_number = highest * n < EXACT / 4

    def compare(q: np.ndarray, d: np.ndarray) -> None:
        if one_number:  # orders by score and then by place, in floating point, which is fastest
            order = (queries[q] @ vectors[d].T) * n + (n - 1 - d)
            order[query_ids[q][:, None] == ids[d][None, :]] = -np.inf
            known = np.where(places[q] < n, scores[q].astype(float) * n + (n - 1 - places[q]), -np.inf)
            both = np.concatenate([known, order], axis=1)
            best = -np.sort(-np.partition(both, both.shape[1] - width, axis=1)[:, -width:], axis=1)
            found = np.isfinite(best)
            score = np.floor(np.where(found, best, 0) / n)
            places[q] = np.where(found, n - 1 - (np.where(found, best, 0) - score * n), n)
            scores[q] = np.where(found, score, LOWEST_SCORE)
            return
        product = queries[q] @ vectors[d].T if highest < EXACT / 4 else queries[q].astype(np.int64) @ vectors[d].astype(np.int64).T
        own = query_ids[q][:, None] == ids[d][None, :]
        both = np.concatenate([scores[q], np.where(own, LOWEST_SCORE, product.astype(np.int64))], axis=1)
        place = np.concatenate([places[q], np.where(own, n, np.broadcast_to(d, own.shape))], axis=1)
        best = np.lexsort((place, ~both), axis=1)[:, :width]  # ~ turns the order of whole numbers around
        scores[q], places[q] = np.take_along_axis(both, best, axis=1), np.take_along_axis(place, best, axis=1)

    def visit(q: Node, d: Node) -> None:
        bound = highest_product(q, d)
        if bound + 1e-6 + 1e-9 * highest < scores[q.rows].min():
            return
        if d.children and (not q.children or d.radius >= q.radius):
            for child in sorted(d.children, key=lambda c: -highest_product(q, c)):
                visit(q, child)
        elif q.children:
            for child in q.children:
                visit(child, d)
        else:
            compare(q.rows, d.rows)

    visit(cover_tree(queries, np.arange(len(queries))), cover_tree(vectors, np.arange(n)))
    return scores, np.where(places < n, places, -1)


def _search(key: tuple, queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    if queries.empty or data.empty:
        return empty
    data = data.sort_values("vec_id")
    ids, query_ids = data["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    scores, places = search_block(
        query_ids, np.stack(queries["vector"]).astype(float), ids, np.stack(data["vector"]).astype(float), k)
    query, rank = np.nonzero(places >= 0)
    return pd.DataFrame({
        "query_id": query_ids[query], "vec_id": ids[places[query, rank]],
        "score": scores[query, rank].astype("int64"),
    })


def spread_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows of the sample, each the farthest from those before it."""
    chosen, distance = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < count and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def integer_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``vector``, each component times ``scale`` and rounded down.

    Left out are vectors that are null, hold a null, NaN or infinity, or differ in
    length from most others.
    """
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    )
    length = usable.agg(F.mode(F.size("embedding"), True)).first()[0]
    return usable.filter(F.size("embedding") == F.lit(length)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = 8192, query_rows: int = 1024,
    max_centres: int = 32, sample_rows: int = 4096,
) -> DataFrame:
    """The ``k`` best vectors for each row of ``vectors`` (vec_id, vector) that ``is_query``.

    Returns query_id, rank (from 1), vec_id and score; of equal scores the
    smaller vec_id ranks first.  All other rows are candidates.  The centres come
    from ``sample_rows`` vectors, chosen by a hash of their id; they change the
    work, not the result.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    total = vectors.count()
    centres = spread_centres(
        np.array([r["vector"] for r in sample], dtype=float), min(max_centres, -(-total // block_rows)))

    @F.pandas_udf("struct<centre:int,distance:double,norm:double>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.stack(batch).astype(float)
            distance = np.stack([np.linalg.norm(rows - c, axis=1) for c in centres], axis=1)
            yield pd.DataFrame({
                "centre": distance.argmin(axis=1).astype("int32"), "distance": distance.min(axis=1),
                "norm": np.linalg.norm(rows, axis=1),
            })

    placed = materialize(
        vectors.withColumn("near", nearest("vector")).select(
            "vec_id", "vector", "near.*", F.coalesce(is_query, F.lit(False)).alias("is_query")),
        "placed-vectors",
    )
    groups = {
        (r["centre"], r["is_query"]): r
        for r in placed.groupBy("centre", "is_query").agg(
            F.count("*").alias("rows"), F.max("distance").alias("radius"), F.max("norm").alias("norm")).collect()
    }
    def node(centre: int, query: bool | None) -> tuple[Node, int]:
        own = [g for (c, q), g in groups.items() if c == centre and query in (None, q)]
        rows = sum(g["rows"] for g in own)
        return Node(np.empty(0), centres[centre], max((g["radius"] for g in own), default=0.0)), rows

    data = {c: node(c, None) for c in range(len(centres))}
    asked = {c: node(c, True) for c in range(len(centres)) if (c, True) in groups}
    blocks = {c: -(-rows // block_rows) for c, (_, rows) in data.items()}
    query_blocks = {c: -(-rows // query_rows) for c, (_, rows) in asked.items()}
    key = ["query_centre", "query_block", "centre", "block"]

    def spread(rows: DataFrame, name: str, count: str, other: str, other_count: str) -> DataFrame:
        """Rows in a block of their own centre, once for each block they are compared with."""
        own = F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int").alias(name)
        other_block = F.explode(F.sequence(F.lit(0), F.col(other_count) - 1)).alias(other)
        # Both sides come from one table; new names for their columns keep them apart.
        return rows.select(*key[::2], own, other_block, "vec_id", "vector").toDF(*key[::2], name, other, "vec_id", "vector")

    def search(pairs: list[tuple[int, int, int, int]]) -> DataFrame:
        """Search pairs of centres; their number is at most the square of ``max_centres``."""
        table = F.broadcast(spark.createDataFrame(pairs, "query_centre int, centre int, query_blocks int, blocks int"))
        own = placed.drop("distance", "norm")
        queries = spread(
            own.filter("is_query").withColumnRenamed("centre", "query_centre").join(table, "query_centre"),
            "query_block", "query_blocks", "block", "blocks")
        candidates = spread(own.join(table, "centre"), "block", "blocks", "query_block", "query_blocks")
        return queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInPandas(
            lambda k_, q, d: _search(k_, q, d, k), RESULT)

    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    home = materialize(search([(c, c, query_blocks[c], blocks[c]) for c in asked]), "nearby-results")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    worst = {
        r["centre"]: r["worst"]
        for r in placed.filter("is_query").select(F.col("vec_id").alias("query_id"), "centre").join(
            home.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") == k), "query_id", "left")
        .groupBy("centre").agg(F.min(F.coalesce("score", F.lit(LOWEST_SCORE))).alias("worst")).collect()
    }
    highest = max(r["norm"] for r in groups.values()) ** 2
    more = [
        (q, c, query_blocks[q], blocks[c])
        for q in asked for c in data
        if q != c and data[c][1] and highest_product(asked[q][0], data[c][0]) + 1e-6 + 1e-9 * highest >= worst[q]
    ]
    found = home.union(search(more)) if more else home
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
