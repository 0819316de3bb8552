"""Known answers: figures printed with their inputs, and edge cases of each rule."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from conftest import rows_of
from marketlens.functions import scalars as S
from marketlens.operators.aggregates import histogram, percentile_of_value
from marketlens.operators.duplicates import duplicate_rows
from marketlens.operators.experiments import events_within_horizon, exclude_cross_test_users
from marketlens.operators.outliers import trim_by_discrete_percentiles, trim_by_quantile
from marketlens.operators.profiling import duplicate_profile
from marketlens.operators.ranking import exact_quantiles
from marketlens.operators.stats import mann_whitney_u, required_sample_size, two_proportion_z
from marketlens.plans.game import payer_activity, race_purchase_activity


def test_conversion_ztest_known_counts(spark):
    df = spark.createDataFrame([(1766, 5383, 1931, 5467)], "xa long, na long, xb long, nb long")
    z, p = two_proportion_z(F.col("xa"), F.col("na"), F.col("xb"), F.col("nb"))
    conv = S.round_half_even(F.lit(100.0) * F.col("xa") / F.col("na"), 1)
    convb = S.round_half_even(F.lit(100.0) * F.col("xb") / F.col("nb"), 1)
    r = df.select(z.alias("z"), p.alias("p"), conv.alias("a"), convb.alias("b")).first()
    assert round(r["z"], 6) == 2.762508
    assert round(r["p"], 6) == 0.002868
    assert (r["a"], r["b"]) == (32.8, 35.3)


def test_required_sample_size():
    assert required_sample_size(0.30, 0.03, 0.05, 0.8) == 3763


def test_rank_sum_known_answer(spark):
    x = [1, 2, 2, 3, 5, 5, 7, 8, 9]
    y = [0, 1, 1, 2, 3, 3, 4, 5, 6, 6]
    df = spark.createDataFrame([("x", float(v)) for v in x] + [("y", float(v)) for v in y] + [("x", None)],
                               "g string, v double")
    r = mann_whitney_u(df, "v", "g", "x", "y", "greater").first()
    assert r == mann_whitney_u(df, "v", "g", "x", "y", "greater").first()
    assert (r["n1"], r["n2"], r["u"]) == (9, 10, 59.0)
    assert round(r["z"], 6) == 1.110582
    assert round(r["p_value"], 6) == 0.133374
    assert r["reject"] is False


def test_rank_sum_degenerate_samples(spark):
    same = spark.createDataFrame([("x", 1.0), ("x", 1.0), ("y", 1.0)], "g string, v double")
    r = mann_whitney_u(same, "v", "g", "x", "y").first()
    assert r["z"] is None and r["p_value"] is None and r["u"] is None
    empty = spark.createDataFrame([("x", 1.0), ("x", 2.0)], "g string, v double")
    r = mann_whitney_u(empty, "v", "g", "x", "y").first()
    assert r["n2"] == 0 and r["z"] is None and r["p_value"] is None


def test_median_discrete_and_interpolated(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "v double")
    assert exact_quantiles(df, "v", [0.5], method="disc").first()[0] == 2.0
    assert exact_quantiles(df, "v", [0.5], method="linear").first()[0] == 2.5


def test_percentile_trims_one_to_hundred_and_null(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)] + [(None,)], "v double")
    kept = [r[0] for r in trim_by_discrete_percentiles(df, [("v", 0.99, "below")]).collect()]
    assert sorted(kept) == [float(v) for v in range(1, 99)]
    kept = [r[0] for r in trim_by_quantile(df, "v", upper=0.99, inclusive=True).collect()]
    assert sorted(kept) == [float(v) for v in range(1, 100)]


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(float(v),) for v in range(0, 11)], "v double")
    rows = histogram(df, "v", 5).orderBy("bin").collect()
    assert [r["rows"] for r in rows] == [2, 2, 2, 2, 3]
    assert rows[0]["lo"] == 0.0 and rows[-1]["hi"] == 10.0


def test_histogram_constant_column_and_empty_bins(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("b", 0.0), ("b", 10.0)], "g string, v double")
    rows = {(r["g"], r["bin"]): r["rows"] for r in histogram(df, "v", 10, ["g"]).collect()}
    assert rows[("a", 1)] == 2 and sum(v for (g, _), v in rows.items() if g == "a") == 2
    assert rows[("b", 1)] == 1 and rows[("b", 10)] == 1 and rows[("b", 5)] == 0
    assert len(rows) == 20


def test_percentile_of_value(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 2, 3)], "v double")
    r = percentile_of_value(df, "v", {"a": 0.0, "b": 2.0, "c": 9.0}).first()
    assert (r["a"], r["b"], r["c"]) == (0.0, 25.0, 100.0)


def test_elapsed_days_floors(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)),
         (dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 1, 22))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(S.elapsed_days("a", "b")).collect()] == [0, -1]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.5, 1.005, -2.5)], "a double, b double, c double")
    r = df.select(S.round_half_up("a"), S.round_half_even("a"), S.round_half_up("b", 2), S.round_half_up("c")).first()
    assert tuple(r) == (3.0, 2.0, 1.01, -3.0)


def test_label_ranges_edges(spark):
    df = spark.createDataFrame([(None,), (0.0,), (30.0,), (30.5,), (31.0,), (181.0,)], "d double")
    ranges = ((1, 30, "month"), (31, 90, "quarter"), (91, 180, "half_year"))
    got = [r[0] for r in df.select(S.label_ranges("d", ranges, "unknown", "longer")).collect()]
    assert got == ["unknown", "longer", "month", "longer", "quarter", "longer"]


def test_cut_bins(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 5, 6, 25, 26)], "n int")
    edges, labels = (0, 1, 2, 3, 5, 10, 25, float("inf")), ("1", "2", "3", "4-5", "6-10", "11-25", "26+")
    got = [r[0] for r in df.select(S.cut("n", edges, labels)).collect()]
    assert got == [None, "1", "4-5", "6-10", "11-25", "26+"]


def test_season_and_weekday(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 2),), (dt.date(2024, 3, 4),), (dt.date(2024, 9, 8),)], "d date")
    got = [tuple(r) for r in df.select(S.season_of("d"), S.weekday_name("d"), S.weekday_number("d")).collect()]
    assert got == [("winter", "Monday", 0), ("spring", "Monday", 0), ("autumn", "Sunday", 6)]


def test_duplicate_rows_and_profile_with_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "k string, v int")
    assert len(duplicate_rows(df, ["k"]).collect()) == 4
    surplus = {r["column_name"]: r["surplus"] for r in duplicate_profile(df.select("k")).collect()}
    assert surplus["k"] == 2 and surplus["*"] == 2


def test_cross_test_exclusion(spark):
    df = spark.createDataFrame(
        [("u1", "B", "t1", "ios"), ("u1", "B", "t2", "ios"), ("u2", "B", "t1", "pc"), ("u2", "A", "t2", "pc"),
         ("u2", "B", "t1", "pc")],
        "user_id string, arm string, ab_test string, device string")
    kept = rows_of(exclude_cross_test_users(df, "t1"))
    assert kept == [("u2", "B", "pc")]


def test_horizon_keeps_earlier_and_under_seven_days(spark):
    reg = dt.datetime(2025, 12, 1, 12)
    rows = [("u", reg, "registration"), ("u", reg - dt.timedelta(hours=1), "login"),
            ("u", reg + dt.timedelta(days=6, hours=23), "purchase"), ("u", reg + dt.timedelta(days=7), "purchase"),
            ("v", reg, "login")]
    df = spark.createDataFrame(rows, "user_id string, event_dt timestamp_ntz, event_name string").withColumn(
        "details", F.lit(None).cast("string"))
    got = sorted((r["event_name"], r["days"]) for r in events_within_horizon(df).collect())
    assert got == [("login", -1), ("purchase", 6), ("registration", 0)]


def test_truncated_and_rounded_purchases_per_buyer(spark):
    players = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "id long, payer int, race_id long")
    races = spark.createDataFrame([(1, "elf")], "race_id long, race string")
    buys = spark.createDataFrame(
        [(i, pid, 1, 10.0, None, dt.datetime(2024, 1, 1)) for i, pid in enumerate([1, 1, 1, 2, 2])],
        "transaction_id long, id long, item_code long, amount double, seller_id string, purchased_at timestamp_ntz")
    assert payer_activity(players, buys).first()["purchases_per_buyer"] == 2
    assert race_purchase_activity(players, buys, races).first()["purchases_per_buyer"] == 3.0


def test_normal_tail_far_out(spark):
    df = spark.createDataFrame([(20.5,), (None,), (0.0,)], "z double")
    got = [r[0] for r in df.select(S.normal_sf("z")).collect()]
    assert math.isclose(got[0], 0.5 * math.erfc(20.5 / math.sqrt(2)), rel_tol=1e-10)
    assert got[1] is None and got[2] == 0.5


def test_ztest_alternatives_and_design_table(spark):
    from marketlens.operators.experiments import sample_adequacy_by_design

    df = spark.createDataFrame([(1766, 5383, 1931, 5467)], "xa long, na long, xb long, nb long")
    out = {}
    for alt in ("larger", "smaller", "two-sided"):
        _, p = two_proportion_z(F.col("xa"), F.col("na"), F.col("xb"), F.col("nb"), alt)
        out[alt] = df.select(p).first()[0]
    assert round(out["larger"], 6) == 0.002868
    assert math.isclose(out["smaller"], 1 - out["larger"], rel_tol=1e-12)
    assert math.isclose(out["two-sided"], 2 * out["larger"], rel_tol=1e-12)
    parts = spark.createDataFrame([("u1", "A", "t1"), ("u2", "B", "t1"), ("u3", "A", "t2")],
                                  "user_id string, arm string, ab_test string")
    designs = spark.createDataFrame([("t1", 0.30, 0.03)], "ab_test string, baseline double, effect double")
    got = rows_of(sample_adequacy_by_design(parts, designs))
    assert got == [("t1", "A", 1, 3763, False), ("t1", "B", 1, 3763, False)]


def test_elapsed_days_ignore_daylight_saving(spark):
    # A 24-hour wall-clock span across a daylight-saving change in the session zone.
    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 1), dt.datetime(2025, 3, 10, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(S.elapsed_days("a", "b")).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_uncleaned_readout_matches_raw_conversion(spark, data_root):
    import os

    from marketlens.operators.experiments import conversion_by_arm, conversion_ztest
    from marketlens.plans.experiments import ab_test_readout
    from marketlens.sources.tables import scan_table

    root = os.path.join(data_root, "sf0.01")
    p, e = scan_table(spark, root, "ab_participants"), scan_table(spark, root, "ab_events")
    raw = ab_test_readout(p, e, cleaned=False).first()
    conv = {r["arm"]: r for r in conversion_by_arm(p, e, "new_checkout_test").collect()}
    z = conversion_ztest(conversion_by_arm(p, e, "new_checkout_test")).first()
    assert (raw["visitors_a"], raw["buyers_a"]) == (conv["A"]["visitors"], conv["A"]["buyers"])
    assert (raw["visitors_b"], raw["buyers_b"], raw["conv_b"]) == (conv["B"]["visitors"], conv["B"]["buyers"],
                                                                  conv["B"]["conversion_pct"])
    assert raw["z"] == z["z"] and raw["p_value"] == z["p_value"]
