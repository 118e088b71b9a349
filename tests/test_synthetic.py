"""Synthetic borrowers lie between a real one and one of its nearest."""

import numpy as np
import pytest

from riskframe.operators.synthetic import nearest_in_leaf, nearest_neighbours, synthesize_between
from riskframe.plans import borrower_reports as borrowers
from riskframe.schema import FEATURES


def _distances(values: np.ndarray) -> np.ndarray:
    spread = values.std(axis=0)
    scaled = values[:, spread > 0] / spread[spread > 0]
    distance = np.sqrt(((scaled[:, None] - scaled[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distance, np.inf)
    return distance


def test_neighbours_agree_with_comparing_all(spark):
    # Made-up points: a third are equal, and one feature is constant.
    values = np.random.default_rng(2).normal(size=(900, 4)) * [1, 10, 100, 0]
    values[::3] = 5, 5, 5, 0
    rows = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(values)], "id long, a double, b double, c double, d double")
    found = nearest_neighbours(rows, "id", ["a", "b", "c", "d"], trees=8, leaf_rows=200).collect()
    distance = _distances(values)
    fifth = np.sort(distance, axis=1)[:, 4]
    hits = [distance[r.id, n] <= fifth[r.id] + 1e-5 for r in found for n in r.neighbours]
    assert len(found) == 900 and all(len(set(r.neighbours)) == 5 for r in found)
    assert np.mean(hits) > 0.95


def test_large_leaves_are_cut_again():
    points = np.random.default_rng(3).normal(size=(3000, 3))
    blocks = nearest_in_leaf(np.arange(3000), points, leaf_rows=100)
    assert sorted(i for ids, _, _ in blocks for i in ids) == list(range(3000))
    assert len(blocks) >= 30


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_borrowers(spark, count):
    ddl = "row_id long, " + ", ".join(f"{f} double" for f in FEATURES)
    rows = spark.createDataFrame([(i, *[float(i)] * 10) for i in range(count) for _ in range(2)], ddl)
    made = synthesize_between(rows, 4).collect()
    assert len(made) == (12 if count == 3 else 0)
    assert all(r.neighbour_id != r.row_id for r in made)
    assert synthesize_between(rows, 0).count() == 0


def test_new_borrowers_lie_between_similar_ones(spark, sf01):
    clean = borrowers.clean_borrowers(spark, sf01).where("Target = 1").toPandas().drop_duplicates("row_id").set_index("row_id")
    made = borrowers.synthesize_distressed(spark, sf01).toPandas()
    copies = borrowers.class_balance(spark, sf01).first()["k"]
    assert len(made) == len(made[["row_id", "copy"]].drop_duplicates()) == copies * len(clean)
    own, other = (clean.loc[made[c], FEATURES].to_numpy(float) for c in ("row_id", "neighbour_id"))
    assert np.allclose(made[FEATURES], own + made[["position"]].to_numpy() * (other - own))
    distance = _distances(clean[FEATURES].to_numpy(float))
    at = {row_id: i for i, row_id in enumerate(clean.index)}
    fifth = np.sort(distance, axis=1)[:, 4]
    hits = [distance[at[a], at[b]] <= fifth[at[a]] + 1e-5 for a, b in zip(made["row_id"], made["neighbour_id"], strict=True)]
    assert np.mean(hits) > 0.95
    assert made["position"].between(0, 1).all() and abs(made["position"].mean() - 0.5) < 0.05
    again = borrowers.synthesize_distressed(spark, sf01).toPandas()
    order = ["row_id", "copy"]
    assert again.sort_values(order, ignore_index=True).equals(made.sort_values(order, ignore_index=True))
