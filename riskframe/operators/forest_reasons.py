"""Why the forest flagged an application: how much each answer moved its score.

An answer's effect is its Shapley value: the change in the expected probability
when the answer becomes known, averaged over all orders in which the answers can
become known.  While an answer is unknown, a split on it is followed both ways,
weighted by the training rows that went each way.

A leaf is reached if every answer on its path lies in a range.  So what it adds depends
only on which of these few answers do, and is worked out once for each
combination; scoring a row means looking it up for every leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.schema import FEATURES


@dataclass
class Leaf:
    """A leaf's distress probability and, for each feature on its path, the range that leads there.

    ``share`` is the part of the training rows that went that way wherever the
    path splits on the feature.
    """

    probability: float
    features: list[int]
    low: np.ndarray
    high: np.ndarray
    share: list[float]

    def effects(self) -> np.ndarray:
        """What each feature adds, by which of the features lie in their range (their bits, the first lowest)."""
        count = len(self.features)
        table = np.zeros((2**count, count))
        for within in product((0, 1), repeat=count):
            row = table[sum(bit << i for i, bit in enumerate(within))]
            for i in range(count):
                others = [j for j in range(count) if j != i]
                for size in range(count):
                    weight = math.factorial(size) * math.factorial(count - size - 1) / math.factorial(count)
                    for known in combinations(others, size):
                        rest = math.prod(within[j] if j in known else self.share[j] for j in others)
                        row[i] += weight * rest * (within[i] - self.share[i]) * self.probability
        return table


def forest_leaves(forest: PipelineModel) -> list[Leaf]:
    """The leaves of all trees of a fitted forest pipeline, each counting for its part of the forest."""
    model = forest.stages[-1]
    trees = model.trees

    def below(node, ranges: dict[int, tuple[float, float, float]]) -> Iterator[Leaf]:
        counts = list(node.impurityStats().stats())
        if node.subtreeDepth() == 0:
            low, high, share = zip(*ranges.values(), strict=True) if ranges else ((), (), ())
            yield Leaf(counts[1] / sum(counts) / len(trees), list(ranges), np.array(low), np.array(high), list(share))
            return
        feature, threshold = node.split().featureIndex(), node.split().threshold()
        low, high, share = ranges.get(feature, (-math.inf, math.inf, 1.0))
        for child, bounds in ((node.leftChild(), (low, min(high, threshold))), (node.rightChild(), (max(low, threshold), high))):
            part = sum(child.impurityStats().stats()) / sum(counts)
            yield from below(child, ranges | {feature: (*bounds, share * part)})

    return [leaf for tree in trees for leaf in below(tree._java_obj.rootNode(), {})]


def score_effects(values: np.ndarray, leaves: list[Leaf], tables: list[np.ndarray]) -> np.ndarray:
    """Every feature's effect for each row of ``values`` (rows by features)."""
    effects = np.zeros(values.shape)
    for leaf, table in zip(leaves, tables, strict=True):
        own = values[:, leaf.features]
        within = (own > leaf.low) & (own <= leaf.high)
        effects[:, leaf.features] += table[within @ (1 << np.arange(len(leaf.features)))]
    return effects


def forest_decline_reasons(flagged: DataFrame, forest: PipelineModel) -> DataFrame:
    """One row per submission and feature: its ``value`` and its ``effect`` on the forest's probability.

    ``base`` is the expected probability with no answer known; with the effects of
    the ten features it adds up to ``rf_probability``.  ``flagged`` holds parsed submissions.
    """
    leaves = forest_leaves(forest)
    tables = [leaf.effects() for leaf in leaves]
    base = sum(leaf.probability * math.prod(leaf.share) for leaf in leaves)

    @F.pandas_udf("array<double>")
    def effects(values: pd.Series) -> pd.Series:
        return pd.Series(list(score_effects(np.stack(values), leaves, tables)) if len(values) else [], dtype=object)

    values = F.array(*[F.col(f).cast("double") for f in FEATURES])
    names = F.array(*map(F.lit, FEATURES))
    scored = flagged.select("submission_id", "application_id", "rf_probability", values.alias("values")).withColumn(
        "effects", effects("values"))
    return scored.select(
        "submission_id", "application_id", "rf_probability", F.inline(F.arrays_zip(
            names.alias("feature"), F.col("values").alias("value"), F.col("effects").alias("effect"))),
    ).select("submission_id", "application_id", "feature", "value", "effect", F.lit(base).alias("base"), "rf_probability")
