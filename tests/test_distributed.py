"""Distributed operators against brute force on small rows that the tests build, hot keys included."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import rows_of
from marketlens.operators.duplicates import keep_first
from marketlens.operators.ranking import cumulative_counts, exact_quantiles
from marketlens.operators.profiling import null_profile
from marketlens.operators.stats import mann_whitney_u, two_proportion_z, two_sample_rank_test
from marketlens.operators.windows import days_since_previous


def _skewed_values(n=4000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", None])
        v = 42.0 if (g == "hot" and i % 2 == 0) else rnd.choice([float(rnd.randint(0, 30)), rnd.random() * 100])
        rows.append((g, v))
    rows += [("a", None), ("a", float("nan")), ("only", 7.0)]
    return rows


def test_exact_quantiles_match_numpy_with_hot_group(spark):
    rows = _skewed_values()
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.99, 1.0]
    for method in ("linear", "disc"):
        got = {r["g"]: r for r in exact_quantiles(df, "v", probs, by="g", method=method, count_name="n").collect()}
        for g in {r[0] for r in rows}:
            vals = np.sort([v for k, v in rows if k == g and v is not None and not math.isnan(v)])
            assert got[g]["n"] == len(vals)
            for i, p in enumerate(probs):
                if method == "linear":
                    exp = float(np.quantile(vals, p))
                else:
                    exp = float(vals[max(1, math.ceil(p * len(vals))) - 1])
                assert math.isclose(got[g][f"q{i}"], exp, rel_tol=1e-12, abs_tol=1e-12), (g, p, method)


def test_quantiles_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_skewed_values(seed=3), "g string, v double")
    a = rows_of(exact_quantiles(df, "v", [0.5, 0.99], by="g"))
    b = rows_of(exact_quantiles(df.repartition(13), "v", [0.5, 0.99], by="g"))
    assert a == b


def test_two_sample_rank_test_against_pandas(spark):
    rnd = random.Random(11)
    rows = [("m", float(rnd.randint(0, 12))) for _ in range(700)]
    rows += [("d", float(rnd.randint(0, 10))) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = two_sample_rank_test(df, "v", "g", "m", "d").first()
    x = np.array([v for g, v in rows if g == "m"])
    y = np.array([v for g, v in rows if g == "d"])
    ranks = pd.Series(np.concatenate([x, y])).rank().to_numpy()
    u = ranks[: len(x)].sum() - len(x) * (len(x) + 1) / 2
    # Brute-force pair count gives the same U.
    assert u == sum((a > b) + 0.5 * (a == b) for a in x for b in y)
    _, t = np.unique(np.concatenate([x, y]), return_counts=True)
    n = len(x) + len(y)
    sigma = math.sqrt(len(x) * len(y) / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
    z = (u - len(x) * len(y) / 2 - 0.5) / sigma
    assert r["u"] == u and math.isclose(r["z"], z, rel_tol=1e-12)
    assert math.isclose(r["p_value"], 0.5 * math.erfc(z / math.sqrt(2)), rel_tol=1e-9)
    assert r["median_x"] == float(np.median(x)) and r["median_y"] == float(np.median(y))
    assert math.isclose(r["mean_x"], x.mean()) and (r["n_x"], r["n_y"]) == (700, 300)


def test_days_since_previous_with_hot_user(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 6, 1)
    rows = []
    for i in range(1500):
        user = "HOT" if i % 3 == 0 else f"u{rnd.randint(0, 60)}"
        ts = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 40))
        rows.append((i, user, ts))
    rows.append((5000, "HOT", rows[0][2]))  # an exact time tie, broken by the id
    df = spark.createDataFrame(rows, "order_id long, user_id string, ts timestamp_ntz")
    got = {r["order_id"]: r["gap"] for r in days_since_previous(df, "user_id", "ts", "order_id", "gap").collect()}
    pdf = pd.DataFrame(rows, columns=["order_id", "user_id", "ts"]).sort_values(["user_id", "ts", "order_id"])
    pdf["day"] = pdf["ts"].dt.normalize()
    pdf["prev"] = pdf.groupby("user_id")["day"].shift()
    for oid, day, prev in zip(pdf["order_id"], pdf["day"], pdf["prev"]):
        exp = None if pd.isna(prev) else (day - prev).days
        assert got[oid] == exp, oid


def test_keep_first_matches_lowest_order(spark):
    rows = [(i, "k" if i % 2 else None, i % 3) for i in range(30)] + [(99, "k", 1)]
    df = spark.createDataFrame(rows, "id long, a string, b int")
    got = rows_of(keep_first(df, ["a", "b"], ["id"]))
    exp = sorted(pd.DataFrame(rows, columns=["id", "a", "b"]).sort_values("id")
                 .drop_duplicates(["a", "b"]).itertuples(index=False, name=None), key=lambda t: t[0])
    assert sorted(got, key=lambda t: t[0]) == [tuple(x) for x in exp]


def test_running_counts_over_extreme_values_and_many_groups(spark):
    values = [float("-inf"), -1e308, -3.0, -1e-320, 0.0, 5e-324, 0.1, 0.1000001, 1.0, 2.0, 1e308, float("inf")]
    rows = [(g, v, 1 + i % 3) for g in range(300) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, v double, w long").repartition(7)
    below = {(r["g"], r["v"]): (r["w_below"], r["w_total"]) for r in cumulative_counts(df, "v", "w", "g").collect()}
    assert all(below[g, v] == (sum(1 + k % 3 for k in range(i)), 24) for g in range(300) for i, v in enumerate(values))


def test_a_hot_group_is_ranked_by_many_tasks(spark):
    counts = spark.range(20_000).select((F.col("id") + 1).cast("double").alias("v"), F.lit(1).alias("w"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = cumulative_counts(counts, "v", "w").withColumn("task", F.spark_partition_id())
        assert ranked.where(F.col("w_below") != F.col("v") - 1).count() == 0
        per_task = [r["count"] for r in ranked.groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(per_task) == 8 and max(per_task) < 2 * 20_000 / 8


def test_rank_tests_without_enough_values_give_nulls(spark):
    for rows in ([], [("m", None)], [("m", 1.0)], [("d", 1.0)], [("m", 2.0), ("m", 3.0)]):
        df = spark.createDataFrame(rows, "g string, v double")
        n = sum(v is not None for g, v in rows if g == "m"), sum(v is not None for g, v in rows if g == "d")
        both, test = two_sample_rank_test(df, "v", "g", "m", "d").first(), mann_whitney_u(df, "v", "g", "m", "d").first()
        assert (both["n_x"], both["n_y"]) == (test["n1"], test["n2"]) == n
        assert both["u"] is both["p_value"] is test["u"] is test["z"] is test["reject"] is None


def test_proportion_test_and_null_profile_without_rows(spark):
    z, p = two_proportion_z(F.lit(0), F.lit(0), F.lit(0), F.lit(0))
    assert tuple(spark.range(1).select(z, p).first()) == (None, None)
    profile = null_profile(spark.createDataFrame([], "a int")).first()
    assert profile["nulls"] == 0 and profile["null_share"] is None
