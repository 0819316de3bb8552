"""Readers, the keyed merge and the streaming totals on small inputs built here."""

from __future__ import annotations

import datetime as dt
import io
import os
import random
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of

from marketlens.sinks.merge import merge_batches, read_merged, stage_batch
from marketlens.sources.zipped import read_zipped_csv
from marketlens.streaming.daily_totals import purchases_daily_totals, start_purchases_daily_stream

SCHEMA = "order_id bigint, user_id string, day date, amount double"


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="marketlens-io-")


def test_zipped_csv_every_archive_and_member(spark):
    folder = _scratch()
    for i in range(3):
        buf = io.StringIO()
        buf.write("order_id,user_id,day,amount\n")
        for j in range(4):
            buf.write(f"{i * 10 + j},u{j},2024-07-0{j + 1},{'' if j == 3 else j * 1.5}\n")
        with zipfile.ZipFile(f"{folder}/export-{i}.zip", "w") as z:
            z.writestr(f"orders-{i}.csv", buf.getvalue())
            if i == 0:
                z.writestr("more.csv", "order_id,user_id,day,amount\n99,z,2024-08-01,9.0\n")
    schema = spark.createDataFrame([], SCHEMA).schema
    got = rows_of(read_zipped_csv(spark, folder, schema))
    assert len(got) == 13
    assert (99, "z", dt.date(2024, 8, 1), 9.0) in got
    assert (3, "u3", dt.date(2024, 7, 4), None) in got


def test_zipped_csv_round_trip(spark):
    from marketlens.sinks.zipped import write_zipped_csv

    folder = f"{_scratch()}/zips"
    rows = [(i, None if i % 7 == 0 else f'text {i}, "quoted"\nand broken', dt.date(2024, 7, 1) if i % 3 else None, i / 3) for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA)
    archives = write_zipped_csv(df.repartition(3), folder, archive_rows=20).collect()
    assert sum(r.rows for r in archives) == 100 and max(r.rows for r in archives) == 20
    assert sorted(os.path.basename(r.path) for r in archives) == sorted(os.listdir(folder))
    with zipfile.ZipFile(archives[0].path) as z:
        assert z.testzip() is None and z.read(z.namelist()[0]).startswith(b"order_id,user_id,day,amount\n")
    assert rows_of(read_zipped_csv(spark, folder, df.schema)) == rows_of(df)
    assert write_zipped_csv(df.limit(0), f"{folder}-none").isEmpty()


def test_buyer_rhythm_stream_late_orders_and_restart(spark, monkeypatch):
    from marketlens.plans.tickets import days_since_previous_order
    from marketlens.streaming import buyer_rhythm

    folder, r = _scratch(), random.Random(3)
    at = lambda: dt.datetime(2024, r.randint(1, 12), r.randint(1, 28), r.randint(0, 23))
    orders = spark.createDataFrame([(i, r.choice("abcdefAB"), at()) for i in range(60)] + [(99, "once", at())], "order_id long, user_id string, created_ts_msk timestamp_ntz")
    run = lambda: buyer_rhythm.run_buyer_rhythm_stream(spark, f"{folder}/in", orders.schema, f"{folder}/out", f"{folder}/state")
    orders.where("order_id % 3 = 0").write.parquet(f"{folder}/in/1")
    run()
    orders.where("order_id % 3 = 1").write.parquet(f"{folder}/in/2")
    with monkeypatch.context() as m:  # stopped after the state was updated and before the table was
        m.setattr(buyer_rhythm, "merge_batch", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(Exception, match="stopped"):
            run()
    orders.where("order_id % 3 = 2").write.parquet(f"{folder}/in/3")
    gaps = orders.join(days_since_previous_order(orders).drop("user_id"), "order_id").groupBy("user_id").agg(
        F.count("*").alias("orders"), F.min("created_ts_msk"), F.max("created_ts_msk"), F.max("days_since_prev_calc").cast("int"),
        F.max_by("days_since_prev_calc", F.struct("created_ts_msk", "order_id")).cast("int"))
    assert rows_of(run()) == rows_of(gaps)
    assert rows_of(run()) == rows_of(gaps)


def test_buyer_rhythm_batch_is_read_once_and_leaves_one_file_per_part(spark):
    from marketlens.streaming import buyer_rhythm

    folder = _scratch()
    orders = spark.range(2000).select(F.col("id").alias("order_id"), F.concat(F.lit("u"), F.col("id") % 500).alias("user_id"),
                                      F.expr("timestamp_ntz '2024-07-01 12:00:00' + make_dt_interval(id DIV 500)").alias("created_ts_msk"))
    for i in range(2):
        orders.where(F.expr("order_id DIV 500 % 2") == i).write.parquet(f"{folder}/in/{i}")
        table = buyer_rhythm.run_buyer_rhythm_stream(spark, f"{folder}/in", orders.schema, f"{folder}/out", f"{folder}/state")
    assert table.groupBy("orders", "longest_gap_days", "last_gap_days").count().collect() == [(4, 1, 1, 500)]
    parts = [names for _, _, files in os.walk(f"{folder}/out/data") if (names := [f for f in files if f.endswith(".parquet")])]
    assert len(parts) >= buyer_rhythm.PARTS and all(len(names) == 1 for names in parts)


def test_merge_replay_and_restart(spark):
    folder = _scratch()
    target = f"{folder}/target"
    rows = [(i, f"u{i % 3}", dt.date(2024, 7, 1 + i % 4), float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA)

    def batch(d):
        return df.where(F.col("day") == F.lit(d))

    days = sorted({r[2] for r in rows})
    merge_batches(spark, target, [(f"d{d}", batch(d)) for d in days[:2]], ["order_id"], "day")
    stage_batch(spark, target, batch(days[2]), ["order_id"], "day")  # a stop mid-load
    applied = merge_batches(spark, target, [(f"d{d}", batch(d)) for d in days], ["order_id"], "day", group=2)
    assert applied == 2
    # Replays under new ids, and an update that moves a key to another day.
    update = spark.createDataFrame([(5, "new", dt.date(2024, 7, 3), -1.0)], SCHEMA)
    merge_batches(spark, target, [("again", batch(days[0])), ("upd", update)], ["order_id"], "day", group=2)
    expected = sorted([r for r in rows if r[0] != 5] + [(5, "new", dt.date(2024, 7, 3), -1.0)])
    assert rows_of(read_merged(spark, target, df.columns)) == expected


def test_merge_survives_a_stop_before_and_during_publishing(spark, monkeypatch):
    from marketlens.sinks import merge

    target = f"{_scratch()}/target"
    make = lambda rows: spark.createDataFrame(rows, SCHEMA)
    day = dt.date(2024, 7, 1)
    old = [(1, "a", day, 1.0), (2, "b", None, 2.0), (None, "c", day, 3.0)]
    new = [(9, "d", day, 9.0), (None, "e", day, 5.0), (3, "f", None, 6.0)]
    after = sorted([old[0], old[1], *new], key=str)
    merge_batches(spark, target, [("one", make(old))], ["order_id"], "day")

    stage_batch(spark, target, make(new), ["order_id"], "day")  # staged, and stopped before its log entry
    assert sorted(map(tuple, read_merged(spark, target).collect()), key=str) == sorted(old, key=str)
    with monkeypatch.context() as m:
        m.setattr(merge, "publish_batch", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            merge_batches(spark, target, [("two", make(new))], ["order_id"], "day")
    assert merge_batches(spark, target, [("one", make(old)), ("two", make(new))], ["order_id"], "day") == 1
    assert sorted(map(tuple, read_merged(spark, target).collect()), key=str) == after
    # After publishing, another delivery changes nothing; an empty batch is logged too.
    assert merge_batches(spark, target, [("two", make(new)), ("none", make([])), ("none", make(old))], ["order_id"], "day") == 1
    assert sorted(map(tuple, read_merged(spark, target).collect()), key=str) == after


def test_purchase_stream_late_rows_and_restart(spark):
    folder = _scratch()
    schema = spark.createDataFrame(
        [], "transaction_id bigint, id bigint, item_code bigint, amount double, seller_id string, "
            "purchased_at timestamp_ntz").schema
    base = dt.datetime(2024, 3, 1, 12)
    files = [
        [(1, 1, 1, 5.0, None, base), (2, 2, 1, 1.0, None, base)],
        [(3, 1, 1, 2.0, None, base + dt.timedelta(days=19))],
        [(4, 3, 1, 7.0, None, base + dt.timedelta(days=6)), (5, 1, 1, None, None, base)],  # 19 days late
        [(6, 2, 1, 4.0, None, base + dt.timedelta(days=19, hours=3))],
        [(7, 4, 1, 3.0, None, base - dt.timedelta(days=300))],
    ]
    out, ckpt, src = f"{folder}/out", f"{folder}/ckpt", f"{folder}/src"
    for i, rows in enumerate(files[:2]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/f{i}")
    start_purchases_daily_stream(spark, src, schema, out, ckpt).awaitTermination()
    for i, rows in enumerate(files[2:], start=2):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/f{i}")
    start_purchases_daily_stream(spark, src, schema, out, ckpt).awaitTermination()
    got = rows_of(purchases_daily_totals(spark, out))
    assert got == [
        (dt.date(2023, 5, 6), 1, 1, 3.0),
        (dt.date(2024, 3, 1), 3, 2, 6.0),
        (dt.date(2024, 3, 7), 1, 1, 7.0),
        (dt.date(2024, 3, 20), 2, 2, 6.0),
    ]


def test_merge_finds_partitions_without_dealing_out_or_reading_rows(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from marketlens.sinks import merge

    target = f"{_scratch()}/target"
    users = ["a", "b/c=d", "100 %", "%3D", "é ü", "", None, "a"]
    old = spark.createDataFrame([(i, u, None, float(i)) for i, u in enumerate(users)], SCHEMA)
    new = old.where("order_id < 7").withColumn("amount", F.lit(0.5))
    merge_batches(spark, target, [("one", old)], ["order_id"], "user_id")
    plans, write = [], DataFrameWriter.parquet
    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (plans.append(self._df._jdf.queryExecution().executedPlan().toString()), write(self, *a, **k))[1])
        threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent to every task
        try:
            version = stage_batch(spark, target, new, ["order_id"], "user_id")
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plans[0] and "SortMergeJoin [part#" not in plans[0]

    spark.sparkContext.setJobGroup("parts", "names of partitions")
    try:
        parts = merge._staged_parts(spark, target, version)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("parts")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert parts == sorted({"-" if u is None else f"={u}" for u in users})
    merge.publish_batch(spark, target, version, ["two"])
    assert rows_of(read_merged(spark, target)) == rows_of(new.union(old.where("order_id = 7")))
