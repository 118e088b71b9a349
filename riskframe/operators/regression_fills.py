"""Fill a borrower's missing features from the same borrower's other features.

Each feature has a linear regression on the others.  A missing value is what its
regression predicts, kept within the known values of the feature.  Where a row lacks
several values, they are inputs of each other's regressions and are settled together.
As the filled rows are also what the regressions are fitted on, fitting and filling
alternate until no fill moves.

A fit needs only sums of products.  Those of rows without gaps never change and are
taken once; each further pass reads the rows with gaps alone.  Nothing but the
regressions passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.schema import FEATURES
from riskframe.workspace import materialize

N = len(FEATURES)


@dataclass(frozen=True)
class Regressions:
    """One regression per feature, in units of each feature's standard deviation from its mean."""

    mean: np.ndarray
    deviation: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    #: Per feature the intercept, then a weight for every feature (0 for itself).
    weights: np.ndarray

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        """Rows with gaps (NaN) filled, in units of standard deviations."""
        values = (rows - self.mean) / self.deviation
        gaps = np.isnan(values)
        values[gaps] = 0
        columns = np.flatnonzero(gaps.any(axis=0))
        open_rows = np.flatnonzero(gaps.any(axis=1))
        while len(open_rows):
            some, missing = values[open_rows], gaps[open_rows]
            before = some.copy()
            for c in columns:
                predicted = np.clip(self.weights[c, 0] + some @ self.weights[c, 1:], self.lowest[c], self.highest[c])
                some[:, c] = np.where(missing[:, c], predicted, some[:, c])
            values[open_rows] = some
            open_rows = open_rows[np.abs(some - before).max(axis=1) > 1e-10]
        return values

    def fill(self, rows: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(rows), self.scaled(rows) * self.deviation + self.mean, rows)


def _known(name: str) -> Column:
    """The feature as a double, null where it is missing."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def _products(rows: DataFrame, now: Regressions, before: Regressions) -> tuple[np.ndarray, float]:
    """For each feature the sums of products over rows that know it, and how far any fill moved."""

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, moved = np.zeros((N, N + 1, N + 1)), 0.0
        for batch in batches:
            values = batch[FEATURES].to_numpy(dtype=float)
            filled = now.scaled(values)
            moved = max(moved, np.abs(filled - before.scaled(values)).max(initial=0))
            with_one = np.column_stack([np.ones(len(filled)), filled])
            for c in range(N):
                known = with_one[~np.isnan(values[:, c])]
                sums[c] += known.T @ known
        yield pd.DataFrame({"place": np.arange(-1, sums.size), "value": np.concatenate([[moved], sums.ravel()])})

    found = rows.select(*FEATURES).mapInPandas(of_task, "place int, value double").groupBy("place").agg(
        F.sum("value").alias("total"), F.max("value").alias("highest")).collect()
    sums, moved = np.zeros(N * (N + 1) ** 2), 0.0
    for r in found:
        if r["place"] < 0:
            moved = r["highest"]
        else:
            sums[r["place"]] = r["total"]
    return sums.reshape(N, N + 1, N + 1), moved


def _fit(products: np.ndarray) -> np.ndarray:
    weights = np.zeros((N, N + 1))
    for c in range(N):
        inputs = [i for i in range(N + 1) if i != c + 1]
        own = products[c] / products[c, 0, 0]
        weights[c, inputs] = np.linalg.lstsq(own[np.ix_(inputs, inputs)], own[inputs, c + 1], rcond=1e-12)[0]
    return weights


def fill_from_features(borrowers: DataFrame, keep: list[str], tolerance: float = 1e-7, most_passes: int = 500) -> DataFrame:
    """The columns ``keep`` and the ten features as doubles, none of them missing.

    Null and NaN count as missing.  Passes end when no fill moves by more than
    ``tolerance`` standard deviations.  A feature that no row knows raises ``ValueError``.
    """
    rows = borrowers.select(*keep, *[_known(f).alias(f) for f in FEATURES])
    stats = rows.agg(*[
        F.struct(F.avg(f), F.stddev_pop(f), F.min(f), F.max(f)).alias(f) for f in FEATURES]).first()
    unknown = [f for f in FEATURES if stats[f][0] is None]
    if unknown and rows.isEmpty():
        return rows
    if unknown:
        raise ValueError(f"cannot fill {', '.join(unknown)}: every value is missing")
    mean, deviation, lowest, highest = np.array([list(stats[f]) for f in FEATURES], dtype=float).T
    deviation = np.where(deviation > 0, deviation, 1.0)
    now = Regressions(mean, deviation, (lowest - mean) / deviation, (highest - mean) / deviation, np.zeros((N, N + 1)))

    gap = F.greatest(*[F.col(f).isNull() for f in FEATURES])
    complete, gaps = rows.where(~gap), materialize(rows.where(gap), "rows-with-gaps")
    fixed, _ = _products(complete, now, now)
    before = now
    for _ in range(most_passes):
        changing, moved = _products(gaps, now, before)
        if now is not before and moved <= tolerance:
            break
        before, now = now, replace(now, weights=_fit(fixed + changing))
    else:
        raise RuntimeError(f"fills still move by {moved} standard deviations after {most_passes} passes")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch[FEATURES] = now.fill(batch[FEATURES].to_numpy(dtype=float))
            yield batch

    return complete.union(gaps.mapInPandas(fill, gaps.schema))
