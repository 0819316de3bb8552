"""Relational, profiling and scalar operators on small frames built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from marketlens.functions import scalars as S
from marketlens.operators.aggregates import compare_means, compare_mix, describe, value_counts
from marketlens.operators.duplicates import distinct_values, key_containment, key_overlap
from marketlens.operators.profiling import (
    narrow_numeric_types,
    null_patterns,
    null_profile,
    row_attrition,
    table_profile,
)
from marketlens.operators.relational import (
    align_aggregates,
    anti_join,
    attach_scalars,
    cast_columns,
    drop_incomplete_rows,
    fill_nulls,
    head_tail,
    join_on_date,
    left_join,
    normalize_column_names,
    semi_join,
    split_entities,
    top_k,
    union_all,
)
from marketlens.operators.windows import rank_groups, share_of_total, share_within_group


def test_left_join_suffixes_and_differing_keys(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "id long, name string")
    b = spark.createDataFrame([(1, "p"), (None, "q")], "person_id long, name string")
    got = rows_of(left_join(a, b, "id", "person_id", ("_people", "_edu")))
    assert got == [(1, "x", 1, "p"), (2, "y", None, None), (None, "z", None, None)]


def test_join_on_date_is_same_day_only(spark):
    facts = spark.createDataFrame([(1, dt.datetime(2024, 6, 1, 23, 59)), (2, dt.datetime(2024, 6, 2, 0, 1))],
                                  "id long, ts timestamp_ntz")
    rates = spark.createDataFrame([(dt.date(2024, 6, 1), 18.5)], "day date, rate double")
    got = rows_of(join_on_date(facts, rates, "ts", "day").select("id", "rate"))
    assert got == [(1, 18.5), (2, None)]


def test_semi_anti_and_scalars(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    keys = spark.createDataFrame([(1,), (None,)], "k long")
    assert rows_of(semi_join(df, keys, "k")) == [(1,)]
    assert rows_of(anti_join(df, keys, "k")) == [(2,), (None,)]
    stats = df.agg(F.max("k").alias("mx"))
    assert rows_of(attach_scalars(df, stats).where("k = mx")) == [(2, 2)]


def test_nulls_casts_and_headers(spark):
    df = spark.createDataFrame([("12.0", "t", None), ("x", None, 1.5), (None, "f", 2.0)],
                               "a string, b string, c double")
    cast = cast_columns(df, {"a": "int", "b": "boolean"})
    assert rows_of(cast) == [(12, True, None), (None, False, 2.0), (None, None, 1.5)]
    assert rows_of(drop_incomplete_rows(df, ignore=["c"])) == [("12.0", "t", None)]
    assert rows_of(fill_nulls(df, "?", ["a", "b"])) == [("12.0", "t", None), ("?", "f", 2.0), ("x", "?", 1.5)]
    raw = spark.createDataFrame([(1, 2, 3)], "`Company  ID` long, `Funding  Total` long, `company  id` long")
    named = normalize_column_names(raw, {2: "round_company_id"})
    assert named.columns == ["company_id", "funding_total", "round_company_id"]
    with pytest.raises(ValueError):
        normalize_column_names(raw)


def test_split_entities_drops_missing_keys(spark):
    wide = spark.createDataFrame([(1, "a", 10), (1, "a", 11), (2, "b", None), (None, None, 12)],
                                 "company_id long, name string, round_id long")
    parts = split_entities(wide, {"c": ("company_id", ["name"]), "r": ("round_id", ["company_id"])})
    assert rows_of(parts["c"]) == [(1, "a"), (2, "b")]
    assert rows_of(parts["r"]) == [(10, 1), (11, 1), (12, None)]


def test_top_k_head_tail_union(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", None)], "k string, v int")
    assert [r["k"] for r in top_k(df, "v", 2, ["k"]).collect()] == ["b", "c"]
    head, tail = head_tail(df, 1, ["v", "k"])
    assert head.first()["k"] == "a" and tail.first()["k"] == "d"
    u = union_all([df, df.select("k"), df])
    assert u.count() == 12 and u.where("v IS NULL").count() == 6


def test_shares_ranks_and_alignment(spark):
    g = spark.createDataFrame([("r1", "a", 3), ("r1", "b", 1), ("r2", "a", 4)], "r string, k string, n long")
    got = rows_of(share_within_group(g, "n", ["r"], "s").select("r", "k", "s"))
    assert got == [("r1", "a", 0.75), ("r1", "b", 0.25), ("r2", "a", 1.0)]
    tot = rows_of(share_of_total(g, {"n": "share"}).select("k", "share"))
    assert sorted(v for _, v in tot) == [0.125, 0.375, 0.5]
    ranks = [r["rk"] for r in rank_groups(g, "n", "rk").orderBy("rk").collect()]
    assert ranks == [1, 2, 3]
    other = spark.createDataFrame([("a", 9)], "k string, m long")
    assert align_aggregates([g, other], ["k"], "full").count() == 3


def test_value_counts_distinct_values_and_key_overlap(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", None), (None, 2)], "s string, n int")
    vc = rows_of(value_counts(df, "s"))
    assert vc == [("x", 2, 2 / 3), ("y", 1, 1 / 3)]
    dv = rows_of(distinct_values(df, ["s", "n"]))
    assert dv == [("n", "1", 1), ("n", "2", 2), ("s", "x", 2), ("s", "y", 1)]
    a = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    b = spark.createDataFrame([(2,), (3,)], "k long")
    assert tuple(key_containment(a, b).first()) == (1, 1, 1)
    ov = rows_of(key_overlap({"a": a, "b": b, "c": b}))
    assert ov == [("a", "b", 2, 2, 1), ("a", "c", 2, 2, 1), ("b", "c", 2, 2, 2)]


def test_profiles_and_attrition(spark):
    df = spark.createDataFrame([(1, None, 2.5), (2, "b", None), (3, None, None)], "id long, s string, x double")
    tp = rows_of(table_profile(df))
    assert tp == [("id", "bigint", 3, 3), ("s", "string", 1, 3), ("x", "double", 1, 3)]
    np_ = {r["column_name"]: (r["nulls"], r["null_share"]) for r in null_profile(df).collect()}
    assert np_["s"] == (2, 2 / 3) and np_["id"] == (0, 0.0)
    pat = rows_of(null_patterns(df, ["s", "x"]))
    assert pat == [("s", 1, 1 / 3), ("s,x", 1, 1 / 3), ("x", 1, 1 / 3)]
    att = rows_of(row_attrition([("raw", df), ("some", df.where("id > 1")), ("none", df.where("id > 9")),
                                 ("after", df.where("id > 9"))]))
    assert att == [("after", 4, 0, 0, None), ("none", 3, 0, 2, 100.0), ("raw", 1, 3, 0, 0.0),
                   ("some", 2, 2, 1, 100 / 3)]


def test_narrowest_types(spark):
    df = spark.createDataFrame(
        [(1, 300, 2.5, 1.0, None, 70000), (-5, -2, 0.1, 2.0, None, 1)],
        "a long, b long, c double, d double, e double, f int")
    got = {r["column_name"]: (r["source_type"], r["narrow_type"]) for r in narrow_numeric_types(df).collect()}
    assert got == {"a": ("bigint", "tinyint"), "b": ("bigint", "smallint"), "c": ("double", "double"),
                   "d": ("double", "tinyint"), "e": ("double", "double"), "f": ("int", "int")}


def test_describe_mix_and_means(spark):
    df = spark.createDataFrame([("s", "a", 1.0), ("s", "b", 3.0), ("w", "a", 5.0), ("w", "a", None)],
                               "p string, k string, v double")
    d = describe(df, ["v"]).first()
    assert (d["count"], d["mean"], d["min"], d["median"], d["max"]) == (3, 3.0, 1.0, 3.0, 5.0)
    mix = rows_of(compare_mix(df, "p", "s", "w", ["k"], "s_share", "w_share"))
    assert mix == [("k", "a", 0.5, 1.0), ("k", "b", 0.5, 0.0)]
    means = rows_of(compare_means(df, "p", "s", "w", ["k"], "v"))
    assert means == [("a", 1.0, 5.0, 400.0), ("b", 3.0, None, None)]


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("p:12", "2024-06-01 10:00:00", 7.0, 2, "kzt", 20.0)],
                               "o string, t string, a double, n long, c string, r double")
    r = df.select(
        S.strip_token("o", "p:").cast("long").alias("id"),
        S.parse_datetime("t").alias("ts"),
        S.parse_datetime(F.lit("not a time"), coerce=True).alias("bad"),
        S.safe_ratio("a", "n", integer=True).alias("q"),
        S.safe_ratio("a", F.lit(0)).alias("z"),
        S.convert_currency("a", "c", "r", "kzt", nominal=100).alias("rub"),
        S.add_days(F.lit(dt.date(2024, 1, 1)), F.lit(2.5)).alias("d"),
        S.map_values(F.lit(3), {1: "one"}).alias("m"),
    ).first()
    assert r["id"] == 12 and r["ts"] == dt.datetime(2024, 6, 1, 10) and r["bad"] is None
    assert r["q"] == 3 and r["z"] is None and r["rub"] == pytest.approx(1.4)
    assert r["d"] == dt.date(2024, 1, 4) and r["m"] == "3"
