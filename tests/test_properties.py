"""Properties that must hold for any input, checked on generated small frames."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import rows_of
from marketlens.operators.aggregates import histogram, value_counts
from marketlens.operators.duplicates import keep_first
from marketlens.operators.ranking import exact_quantiles
from marketlens.operators.stats import mann_whitney_u

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-100, 100, allow_nan=False))
samples = st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), values), min_size=1, max_size=60)


@SETTINGS
@given(rows=samples)
def test_rank_sum_statistics_are_complementary(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    a = mann_whitney_u(df, "v", "g", "x", "y").first()
    b = mann_whitney_u(df, "v", "g", "y", "x").first()
    if a["u"] is not None:
        assert math.isclose(a["u"] + b["u"], a["n1"] * a["n2"], abs_tol=1e-9)
    else:
        assert b["u"] is None


@SETTINGS
@given(rows=samples, bins=st.integers(1, 7))
def test_histogram_counts_every_value_once(spark, rows, bins):
    df = spark.createDataFrame(rows, "g string, v double")
    got = rows_of(histogram(df, "v", bins, ["g"]))
    for g in {r[0] for r in rows if r[1] is not None}:
        mine = [r for r in got if r[0] == g]
        assert len(mine) == bins
        assert sum(r[4] for r in mine) == sum(1 for k, v in rows if k == g and v is not None)


@SETTINGS
@given(rows=samples)
def test_value_shares_sum_to_one_per_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = value_counts(df, "v", ["g"]).collect()
    for g in {r["g"] for r in got}:
        assert math.isclose(sum(r["share"] for r in got if r["g"] == g), 1.0)


@SETTINGS
@given(rows=samples)
def test_keep_first_is_idempotent(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g string, v double")
    once = keep_first(df, ["g"], ["id"])
    assert rows_of(keep_first(once, ["g"], ["id"])) == rows_of(once)
    assert once.count() == len({g for g, _ in rows})


@SETTINGS
@given(rows=samples, parts=st.integers(1, 9))
def test_quantiles_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v double")
    a = rows_of(exact_quantiles(df, "v", [0.1, 0.5, 0.99], by="g", method="disc"))
    b = rows_of(exact_quantiles(df.repartition(parts), "v", [0.1, 0.5, 0.99], by="g", method="disc"))
    assert a == b
