"""Estimates within their stated errors, chains, spread joins and intervals, against plain Python and pandas."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from marketlens.operators.chains import follow_chains
from marketlens.operators.lookups import join_last_known
from marketlens.operators.resampling import bootstrap_mean_difference
from marketlens.operators.skew import spread_join
from marketlens.plans import experiments, item_sales, listing_prices, ticket_buyers


def _tables(data_root, folder, *names):
    return [pd.read_parquet(os.path.join(data_root, folder, f"{n}.parquet")) for n in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_sales_stay_within_their_errors(spark, data_root, folder):
    rows = item_sales.run_item_sales_monitor(spark, os.path.join(data_root, folder)).collect()
    (buys,) = _tables(data_root, folder, "purchases")
    buys = buys[buys.amount.notna()]
    groups = {}
    for period, rule in (("week", "W-SUN"), ("month", "M")):
        for (item, start), g in buys.groupby(["item_code", buys.purchased_at.dt.to_period(rule).dt.start_time.dt.date]):
            groups[item, period, start] = g
    assert {(r.item_code, r.period, r.period_start) for r in rows} == set(groups)
    for r in rows:
        g = groups[r.item_code, r.period, r.period_start]
        n, exact = len(g), g.id.nunique()
        assert r.purchases == n and abs(r.buyers - exact) <= 0.05 * exact
        for p, price in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (g.amount == price).any()
            assert (g.amount < price).sum() <= (p + 0.02) * n and (g.amount <= price).sum() >= (p - 0.02) * n


def test_shared_audiences_stay_within_their_errors(spark, data_root):
    rows = ticket_buyers.run_organizer_audience_overlap(spark, os.path.join(data_root, "sf0.01")).collect()
    orders, events = _tables(data_root, "sf0.01", "ticket_orders", "ticket_events")
    buyers = orders.merge(events.dropna(subset=["organizers"]), on="event_id").groupby("organizers").user_id.agg(set)
    assert {(r.organizer_a, r.organizer_b) for r in rows} == {(a, b) for a in buyers.index for b in buyers.index if a < b}
    for r in rows:
        a, b = buyers[r.organizer_a], buyers[r.organizer_b]
        assert abs(r.buyers_a - len(a)) <= 0.05 * len(a) and abs(r.buyers_b - len(b)) <= 0.05 * len(b)
        assert 0 <= r.shared_buyers and abs(r.shared_buyers - len(a & b)) <= 0.05 * len(a | b)


def test_price_estimates_beat_the_plain_rule(spark, data_root):
    got = listing_prices.run_flat_price_estimates(spark, os.path.join(data_root, "sf0.1")).toPandas().set_index("id")
    flats, adverts, places = _tables(data_root, "sf0.1", "flats", "adverts", "localities")
    df = adverts.merge(flats, on="id").merge(places, on="city_id")
    df = df[(df.last_price > 0) & (df.total_area > 0)]
    df["capital"] = df.city == "Capital City"
    rate = (df.last_price / df.total_area)[df.id % 5 != 0].groupby(df.capital).median()
    held = df[df.id % 5 == 0].set_index("id")
    plain = (held.total_area * held.capital.map(rate) - held.last_price).abs() / held.last_price
    assert set(got.index) == set(held.index) and (got.estimate > 0).all()
    assert ((got.estimate - got.last_price).abs() / got.last_price).median() <= plain.median()


def test_spend_interval_matches_drawing_visitors_anew(spark, data_root):
    rng = np.random.default_rng(1)
    rows = [(f"u{i}", "A" if i % 2 else "B", float(rng.choice([0, 0, 0, 9.99, 120.5]) + (i % 2 == 0))) for i in range(1000)]
    df = spark.createDataFrame(rows, "user_id string, arm string, spend double")
    interval = lambda d: tuple(bootstrap_mean_difference(d, "spend", "arm", "A", "B", "user_id").first())
    lower, upper = interval(df)
    assert interval(df.orderBy("spend").repartition(7)) == (lower, upper)
    a, b = (np.array([r[2] for r in rows if r[1] == arm]) for arm in "AB")
    drawn = [rng.choice(b, len(b)).mean() - rng.choice(a, len(a)).mean() for _ in range(20_000)]
    exact = np.percentile(drawn, [2.5, 97.5])
    assert np.abs(np.array([lower, upper]) - exact).max() <= 0.1 * (exact[1] - exact[0])
    assert interval(df.where("arm = 'A'")) == (None, None)
    row = experiments.run_ab_spend_lift(spark, os.path.join(data_root, "sf0.01")).first()
    readout = experiments.run_ab_test_readout(spark, os.path.join(data_root, "sf0.01")).first()
    assert (row.visitors_a, row.visitors_b) == (readout.visitors_a, readout.visitors_b) and row.lower < row["diff"] < row.upper


def test_chains_of_any_length_and_circles(spark):
    links = {i: i + 1 for i in range(300)} | {1000 + i: 1000 + (i + 1) % 7 for i in range(7)} | {2000: 1003, 2001: 2000} | {3000 + i: 150 for i in range(400)}
    expected = set()
    for node in links:
        seen, at = {node}, links[node]
        while at in links and at not in seen:
            seen.add(at)
            at = links[at]
        expected.add((node, None, None, True) if at in links else (node, at, len(seen), False))
    assert {tuple(r) for r in follow_chains(spark.createDataFrame(list(links.items()), "c long, p long"), "c", "p").collect()} == expected
    assert follow_chains(spark.createDataFrame([], "c long, p long"), "c", "p").isEmpty()


def test_spread_join_deals_a_hot_key_to_all_tasks(spark):
    left = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("k"), "id").unionByName(spark.createDataFrame([(None, -1)], "k long, id long"))
    right = spark.createDataFrame([(7, "hot"), (9, "cold"), (9, "again"), (5, "none"), (-3, "never"), (None, "null")], "k long, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert rows_of(spread_join(left, right, "k", how)) == rows_of(left.join(right, "k", how))
    old = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for c, v in zip(old, ("-1", "false")):
            spark.conf.set(c, v)
        sizes = [r["count"] for r in spread_join(left, right.hint("merge"), "k", "left").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for c, v in old.items():
            spark.conf.set(c, v)
    assert len(sizes) == 8 and max(sizes) <= 2 * np.median(sizes)


def test_last_known_values(spark):
    rng = random.Random(2)
    known = sorted(rng.sample(range(10, 90), 12))
    day = lambda n: F.date_add(F.lit("2024-01-01").cast("date"), n)
    series = spark.createDataFrame([(d, float(d)) for d in known], "n int, rate double").select(day(F.col("n")).alias("rate_date"), "rate")
    rows = spark.createDataFrame([(n,) for n in range(100)] + [(None,)], "n int").select("n", day(F.col("n")).alias("sold"))
    got = {r.n: r.rate for r in join_last_known(rows, series, "sold", "rate_date").collect()}
    assert got == {n: max((float(d) for d in known if d <= n), default=None) for n in range(100)} | {None: None}
    assert {r.rate for r in join_last_known(rows, series.limit(0), "sold", "rate_date").collect()} == {None}
