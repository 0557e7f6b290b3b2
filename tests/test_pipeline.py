"""Atomic silver publish, failure cases, layout, incremental and streaming maintenance."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from cartlake.plans import gold, silver
from cartlake.schemas import EFFECT_COLUMNS, EFFECT_LANDING_SCHEMA, SESSION_COLUMNS, SESSION_LANDING_SCHEMA
from cartlake.sources import tables
from cartlake.streaming import incremental, streams
from tests.fixtures import effect_rows, landing_frames, session_rows

INBOX_SCHEMA = "file_name string, file_kind string, delivered_at timestamp_ntz, content string"


def test_header_only_input_gives_empty_tables_and_null_sums(spark):
    sessions_raw = spark.createDataFrame([], SESSION_LANDING_SCHEMA)
    effects_raw = spark.createDataFrame([], EFFECT_LANDING_SCHEMA)
    t = silver.silver_tables(sessions_raw, effects_raw)
    assert t["sessions_with_discounts"].count() == 0
    from cartlake.plans import silver_checks
    profile = silver_checks.null_profile(t["customer_sessions"]).first()
    assert tuple(profile) == (None, None, None, None)
    kpis = gold.revenue_kpis(gold.fact_orders(t["sessions_with_discounts"])).first()
    assert tuple(kpis) == (None, None, None)


def _files(spark):
    # Made-up deliveries: a late close of s2 and a new session, then effects.
    sessions_csv = "\n".join([
        ",".join(SESSION_COLUMNS),
        "S2,2025-02-10 09:05:00 UTC,2025-02-11 UTC,,cancelled,50,,ST1,3,In-Store",
        "n1,2025-04-30 10:00:00 UTC,,,open,10,cp_9,,1,web",
    ])
    effects_csv = "\n".join([
        ",".join(EFFECT_COLUMNS),
        "e20,s1,,2025-01-03T00:00:00.000Z,setDiscountPerItem,,2",
        "e21,n1,,2025-04-30T10:00:00.000Z,setDiscountPerItem,,1.25",
    ])
    bad_csv = "\n".join([",".join(EFFECT_COLUMNS), "e22,s1,,,x"])
    rows = [
        ("in/s-1.csv", "customer_sessions", dt.datetime(2025, 5, 1), sessions_csv),
        ("in/e-1.csv", "effects", dt.datetime(2025, 5, 2), effects_csv),
        ("in/e-2.csv", "effects", dt.datetime(2025, 5, 2), bad_csv),
    ]
    return spark.createDataFrame(rows, INBOX_SCHEMA)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _assert_rebuilt(got, want):
    for name, df in want.items():
        assert _same(silver.public(got[name], silver.PUBLIC_COLUMNS[name]), df)


def test_a_load_writes_only_what_was_delivered(spark, tmp_path):
    files = _files(spark)
    sessions_raw, effects_raw = landing_frames(spark)
    root = str(tmp_path / "state")
    incremental.ensure_base(spark, root, sessions_raw, effects_raw)
    incremental.apply_pending(spark, root, files)
    added = tables.read_published(spark, root)
    assert {r.session_key for r in added["session_records"].collect()} == {"s2", "n1"}
    assert {r.session_key for r in added["effect_records"].collect()} == {"s1", "n1"}
    assert {r.session_key for r in added["sessions_with_discounts"].collect()} == {"s1", "s2", "n1"}


def _backlog(spark, days=11):
    # Made-up deliveries: every day s1 is sold for a dollar more, with a larger discount of the same type.
    rows = []
    for day in range(1, days + 1):
        rows.append((f"in/s-{day}.csv", "customer_sessions", dt.datetime(2025, 5, day), "\n".join([
            ",".join(SESSION_COLUMNS), f"s1,2025-01-01 00:00:00 UTC,,,closed,{200 + day},,,2,ECOM"])))
        rows.append((f"in/e-{day}.csv", "effects", dt.datetime(2025, 5, day, 1), "\n".join([
            ",".join(EFFECT_COLUMNS), f"e{day},b1,,2025-01-01T00:00:00.000Z,setDiscountPerItem,,{day}"])))
    return spark.createDataFrame(rows, INBOX_SCHEMA)


def test_a_stream_keeps_few_state_partitions_however_wide_shuffles_are(spark, tmp_path):
    inbox_dir, setting = str(tmp_path / "inbox"), "spark.sql.shuffle.partitions"
    _backlog(spark, 1).coalesce(1).write.parquet(inbox_dir)
    before = spark.conf.get(setting)
    spark.conf.set(setting, 24)
    try:
        counts = streams.effect_type_hourly_stream(spark, inbox_dir, str(tmp_path / "cp"), str(tmp_path / "out")).collect()
        assert spark.conf.get(setting) == "24"
    finally:
        spark.conf.set(setting, before)
    assert [row.effects for row in counts] == [1]
    kept = [name for name in os.listdir(tmp_path / "cp" / "state" / "0") if name.isdigit()]
    assert len(kept) == max(spark.sparkContext.defaultParallelism, streams.LEAST_STATE_PARTITIONS)


def _write_inbox(spark, files, inbox_dir):
    times = [r[0] for r in files.select("delivered_at").distinct().orderBy("delivered_at").collect()]
    for i, t in enumerate(times):
        files.where(F.col("delivered_at") == t).coalesce(1).write.parquet(os.path.join(inbox_dir, f"d{i}"))


def test_fixture_rows_are_whole(spark):
    assert len(effect_rows()) == 12 and len(session_rows()) == 10


def test_late_window_drops_records_behind_the_watermark(spark, tmp_path):
    # Made-up deliveries: the second holds a start time two weeks behind the first.
    header = ",".join(SESSION_COLUMNS)
    first = "\n".join([header, "w1,2025-05-04 10:00:00 UTC,,,open,1,,,1,web",
                       "w2,2025-05-05 10:00:00 UTC,,,open,1,,,1,web"])
    second = "\n".join([header, "w3,2025-04-20 12:00:00 UTC,,,open,1,,,1,web",
                        "w4,2025-05-09 10:00:00 UTC,,,open,1,,,1,web"])
    inbox_dir = str(tmp_path / "inbox")
    for i, content in enumerate([first, second]):
        spark.createDataFrame(
            [(f"in/w{i}.csv", "customer_sessions", dt.datetime(2025, 5, 5 + 4 * i, 12), content)], INBOX_SCHEMA
        ).coalesce(1).write.mode("append").parquet(inbox_dir)
    out = streams.late_session_window_stream(spark, inbox_dir, str(tmp_path / "cp"), str(tmp_path / "out"),
                                             watermark="2 days")
    windows = {(r.window_start.date(), r.channel): r.sessions for r in out.collect()}
    assert windows == {(dt.date(2025, 5, 4), "Online"): 1, (dt.date(2025, 5, 5), "Online"): 1,
                       (dt.date(2025, 5, 9), "Online"): 1}
