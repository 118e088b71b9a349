"""Feature drift and calibration against direct computations."""

import math
import random

import pytest

from riskframe.operators import monitoring


def test_population_stability_matches_direct_formula(spark):
    rnd = random.Random(5)
    ref = [(float(rnd.randint(0, 20)), rnd.random()) for _ in range(500)]
    cur = [(float(rnd.randint(5, 30)), rnd.random() * 2) for _ in range(300)]
    ref_df = spark.createDataFrame(ref, "a double, b double")
    cur_df = spark.createDataFrame(cur + [(None, 0.5)], "a double, b double")
    got = {r.column_name: r for r in monitoring.population_stability(ref_df, cur_df, ["a", "b"], bins=5).collect()}
    cuts = monitoring.quantile_cuts(ref_df, ["a", "b"], bins=5)
    for i, name in enumerate(["a", "b"]):
        def shares(values):
            counts = {}
            for v in values:
                b = sum(1 for c in cuts[name] if c < v)
                counts[b] = counts.get(b, 0) + 1
            return {k: n / len(values) for k, n in counts.items()}, counts
        ref_share, _ = shares([r[i] for r in ref])
        cur_values = [r[i] for r in cur] + ([0.5] if name == "b" else [])
        cur_share, _ = shares(cur_values)
        psi = 0.0
        for b in set(ref_share) | set(cur_share):
            p = max(cur_share.get(b, 0.0), monitoring.PSI_SHARE_FLOOR)
            q = max(ref_share.get(b, 0.0), monitoring.PSI_SHARE_FLOOR)
            psi += (p - q) * math.log(p / q)
        assert got[name].psi == pytest.approx(psi, rel=1e-9)
        assert got[name].reference_rows == 500 and got[name].current_rows == len(cur_values)


def test_identical_tables_do_not_drift(spark):
    df = spark.range(1000).selectExpr("cast(id % 37 as double) as a")
    assert monitoring.population_stability(df, df, ["a"]).first().psi == pytest.approx(0.0, abs=1e-12)


def test_calibration_bands(spark):
    rows = [(0.05, 0), (0.07, 1), (0.95, 1), (1.0, 1), (0.5, 0)]
    df = spark.createDataFrame(rows, "p double, Target int")
    out = {r.band: r for r in monitoring.calibration_table(df, {"m": "p"}).collect()}
    assert sorted(out) == [0, 5, 9]
    assert out[0].rows == 2 and out[0].observed_rate == 0.5
    assert out[9].rows == 2 and out[9].mean_probability == pytest.approx(0.975)
