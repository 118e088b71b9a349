"""New borrowers placed between similar real ones, to rebalance a training table.

Similar borrowers are found without comparing all pairs.  Several trees of random
cuts each deal the borrowers to leaves of about ``LEAF_ROWS``; every leaf is searched
in full, and the nearest of all leaves are taken.  Neighbours that one tree parts
mostly share a leaf of another.  The cuts are medians of a bounded sample; leaves that
come out larger, as in tables beyond what the sample can divide, are cut again where
they are searched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.schema import FEATURES

NEIGHBOURS = 5
TREES = 4
LEAF_ROWS = 4096
SAMPLE_ROWS = 100_000
_SAMPLE_ROWS_PER_LEAF = 20
_HASH_STEPS = 1 << 30


def _share(*of: str | int) -> Column:
    """A number from 0 up to 1 that depends only on the given columns and constants."""
    return F.pmod(F.xxhash64(*[F.lit(c) if isinstance(c, int) else F.col(c) for c in of]), F.lit(_HASH_STEPS)) / _HASH_STEPS


def random_cuts(sample: np.ndarray, rows: int, leaf_rows: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level of a tree, a direction and every node's median along it."""
    rng = np.random.default_rng(seed)
    leaves = min(rows / leaf_rows, len(sample) / _SAMPLE_ROWS_PER_LEAF)
    levels, node = [], np.zeros(len(sample), dtype=np.int64)
    for level in range(int(np.ceil(np.log2(max(leaves, 1))))):
        direction = rng.normal(size=sample.shape[1])
        along = sample @ direction
        order = np.argsort(node, kind="stable")
        parts = np.split(along[order], np.searchsorted(node[order], np.arange(1, 2**level)))
        cuts = np.array([np.median(part) if len(part) else 0.0 for part in parts])
        levels.append((direction, cuts))
        node = 2 * node + (along > cuts[node])
    return levels


def leaf_of(points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    node = np.zeros(len(points), dtype=np.int64)
    for direction, cuts in levels:
        node = 2 * node + (points @ direction > cuts[node])
    return node


def nearest_in_leaf(ids: np.ndarray, points: np.ndarray, leaf_rows: int, count: int = NEIGHBOURS) -> list[tuple]:
    """(ids, their nearest others' ids, squared distances) in blocks; too large a leaf is cut first."""
    if len(ids) > 4 * leaf_rows:
        leaf = leaf_of(points, random_cuts(points, len(points), leaf_rows, seed=len(points)))
        parts = [np.flatnonzero(leaf == n) for n in np.unique(leaf)]
        if len(parts) > 1:
            return [block for part in parts for block in nearest_in_leaf(ids[part], points[part], leaf_rows, count)]
    count = min(count, len(ids) - 1)
    if count < 1:
        return []
    blocks, lengths = [], (points**2).sum(axis=1)
    for start in range(0, len(ids), 512):
        block = points[start:start + 512]
        distance = np.maximum(lengths[start:start + 512, None] + lengths - 2 * block @ points.T, 0)
        distance[np.arange(len(block)), start + np.arange(len(block))] = np.inf
        near = np.argpartition(distance, count - 1, axis=1)[:, :count]
        blocks.append((ids[start:start + 512], ids[near], np.take_along_axis(distance, near, axis=1)))
    return blocks


def nearest_neighbours(rows: DataFrame, key: str, features: list[str], count: int = NEIGHBOURS, trees: int = TREES,
                       leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Each row's ``key`` with ``neighbours``: the keys of its ``count`` nearest others (all, if fewer), nearest first.

    ``key`` is unique.  Distance is Euclidean over ``features``, each divided by its standard
    deviation.  A row that is alone has no result.
    """
    stats = rows.agg(F.count("*").alias("rows"), *[F.stddev_pop(f).alias(f) for f in features]).first()
    scaled = [F.col(f) / stats[f] for f in features if stats[f]]
    # Equal rows differ by a hair, so that cuts can part them where they are many.
    points = rows.select(F.col(key).alias("id"), F.array(*scaled, _share(key, 1) * 1e-6).alias("point"))
    sample = points.where(_share("id", 2) < SAMPLE_ROWS / max(stats["rows"], 1)).orderBy("id").toPandas()
    sampled = np.stack(sample["point"]) if len(sample) else np.zeros((0, len(scaled) + 1))
    forest = [random_cuts(sampled, stats["rows"], leaf_rows, seed) for seed in range(trees)]
    if not forest[0]:
        forest = forest[:1]  # one leaf holds all rows

    @F.pandas_udf("array<long>")
    def leaves(point: pd.Series) -> pd.Series:
        stacked = np.stack(point)
        return pd.Series(list(np.stack([leaf_of(stacked, levels) for levels in forest], axis=1)))

    def search(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("id")
        found = nearest_in_leaf(leaf["id"].to_numpy(), np.stack(leaf["point"]), leaf_rows, count)
        return pd.DataFrame({
            "id": np.concatenate([ids for ids, _, _ in found]) if found else [],
            "near": pd.Series([n for _, near, _ in found for n in near], dtype=object),
            "distance": pd.Series([d for _, _, distance in found for d in distance], dtype=object),
        })

    found = points.select("id", "point", F.posexplode(leaves("point")).alias("tree", "leaf")).groupBy("tree", "leaf").applyInPandas(
        search, "id long, near array<long>, distance array<double>")
    pairs = found.select("id", F.inline(F.arrays_zip("distance", "near")))
    # The same pair may differ in the last digits between leaves.
    nearest = pairs.groupBy("id", "near").agg(F.min("distance").alias("distance")).groupBy("id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("distance", "near"))), 1, count).alias("nearest"))
    return nearest.select(F.col("id").alias(key), F.col("nearest.near").alias("neighbours"))


def synthesize_between(rows: DataFrame, copies: int, key: str = "row_id", seed: int = 1225) -> DataFrame:
    """``copies`` new rows for each key, each at a random place between it and one of its nearest neighbours.

    Rows that share a key count as one.  Which neighbour and which place depend only
    on the key, the copy and ``seed``.
    """
    real = rows.groupBy(key).agg(F.min(F.struct(*[F.col(f).cast("double").alias(f) for f in FEATURES])).alias("own"))
    near = nearest_neighbours(real.select(key, "own.*"), key, FEATURES)
    drawn = real.join(near, key).select(
        key, "own", "neighbours", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy")).where(F.lit(copies > 0)).select(
        key, "own", "copy", _share(key, "copy", seed).alias("position"),
        F.get("neighbours", F.floor(_share(key, "copy", seed + 1) * F.size("neighbours")).cast("int")).alias("neighbour_id"))
    others = real.select(F.col(key).alias("neighbour_id"), F.col("own").alias("other"))
    return drawn.join(others, "neighbour_id").select(
        key, "copy", "neighbour_id", "position",
        *[(F.col(f"own.{f}") + F.col("position") * (F.col(f"other.{f}") - F.col(f"own.{f}"))).alias(f) for f in FEATURES])
