"""Odd deliveries: very wide records, files spread over tasks, and start times in the future."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq

from cartlake.functions.parse import parse_timestamp
from cartlake.operators.preselect import certain_others, possible_matches
from cartlake.plans.models import fit_and_forecast, store_daily_series
from cartlake.schemas import SESSION_FILE_WIDTHS
from cartlake.sources import tables
from cartlake.streaming import streams

FILES = "file_name string, file_kind string, delivered_at timestamp_ntz, content string"
HEADER = ",".join(SESSION_FILE_WIDTHS)


def _session(session_id: str, created: str, channel: str = "web") -> str:
    values = {"session_id": session_id, "created": created, "state": "open", "channel": channel}
    return ",".join(values.get(column, "") for column in SESSION_FILE_WIDTHS)


def _file(name: str, day: int, *records: str) -> tuple:
    return name, "customer_sessions", dt.datetime(2025, 5, day, 3), "\n".join([HEADER, *records, ""])


def test_future_start_times_dont_hide_real_sessions(spark, tmp_path):
    deliveries = [
        _file("one", 1, _session("a", "2025-04-30 10:00:00 UTC"), _session("x", "2099-01-01 00:00:00 UTC")),
        _file("two", 2, _session("b", "2025-05-01 10:00:00 UTC")),
        _file("three", 3, _session("c", "2025-05-02 10:00:00 UTC")),
    ]
    inbox_dir = str(tmp_path / "inbox")
    for delivery in deliveries:
        spark.createDataFrame([delivery], FILES).coalesce(1).write.mode("append").parquet(inbox_dir)
    found = streams.late_session_window_stream(spark, inbox_dir, str(tmp_path / "state"), str(tmp_path / "out")).collect()
    assert sorted((row.window_start.day, row.sessions) for row in found) == [(1, 1), (2, 1), (30, 1)]
    odd = streams.started_after_delivery(spark.createDataFrame(deliveries, FILES)).collect()
    assert [(row.file_name, row.records) for row in odd] == [("one", 1)]


def test_fractions_of_any_length(spark):
    rows = spark.createDataFrame([("2025-01-02 03:04:05.1234567891 UTC",), ("2025-01-02T03:04:05.99950000000000Z",)], "t string")
    assert [row[0] for row in rows.select(parse_timestamp("t")).collect()] == [
        dt.datetime(2025, 1, 2, 3, 4, 5, 123000), dt.datetime(2025, 1, 2, 3, 4, 6)]


def test_forecast_learns_no_days_after_the_last_session(spark):
    rows = [("closed", dt.datetime(2025, 4, day, 9), "ST-1", "Offline", 100.0) for day in (1, 2, 4)]
    sessions = spark.createDataFrame(
        rows, "state string, created_at timestamp_ntz, store_integration_id string, channel string, net_revenue double")
    series = store_daily_series(sessions, "2025-04-09").orderBy("day").toPandas()
    assert [(day.day, net) for day, net in zip(series.day, series.net, strict=True)] == [(1, 100), (2, 100), (3, 0), (4, 100)]
    forecast = fit_and_forecast(series, 2, "2025-04-09")
    assert list(pd.to_datetime(forecast.forecast_date).dt.day) == [10, 11]


def test_preselection_keeps_every_match_and_little_else(spark):
    rows = spark.range(20_000).selectExpr("nullif(concat('s', id % 10000), 's7') AS session_key", "id")
    keys = spark.range(0, 10_000, 100).selectExpr("nullif(concat('s', id + 7), 's7') AS session_key")
    kept = [row.session_key for row in possible_matches(rows, keys, "session_key").collect()]
    assert all(kept.count(row.session_key) == 2 for row in keys.collect())
    assert len(kept) < 220


def test_rows_are_either_possible_matches_or_certain_others(spark):
    rows = spark.range(20_000).selectExpr("nullif(concat('s', id % 10000), 's7') AS session_key", "id")
    for keys in (rows.where("id % 100 = 7"), rows.limit(0)):
        others = certain_others(rows, keys, "session_key")
        assert others.count() >= 20_000 - 220
        both = others.unionByName(possible_matches(rows, keys, "session_key"))
        assert sorted(row.id for row in both.collect()) == list(range(20_000))


def test_published_ids_take_little_more_than_half_their_length(spark, tmp_path):
    ids = spark.range(20_000).selectExpr("substr(sha2(cast(id AS string), 256), 1, 36) AS session_id")
    tables.publish_together({"ids": ids.coalesce(1)}, str(tmp_path))
    written = [pq.ParquetFile(path).metadata.row_group(0).column(0) for path in tmp_path.glob("runs/*/ids/*.parquet")]
    assert sum(column.total_compressed_size for column in written) < 20_000 * 36 * 0.65
