"""Delivered CSV files: tokenising, validation, quarantine and landing."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest
from cartlake.schemas import EFFECT_COLUMNS, SESSION_COLUMNS
from cartlake.sources import tables

SESSION_HEADER = ",".join(SESSION_COLUMNS)
EFFECT_HEADER = ",".join(EFFECT_COLUMNS)
T1 = dt.datetime(2025, 5, 1, 12, 0)
T2 = dt.datetime(2025, 5, 2, 12, 0)

# All file contents below are made up for the tests.
GOOD_SESSIONS = "\r\n".join([
    SESSION_HEADER,
    'a1,2025-04-30 10:00:00 UTC,,,open,12.50,cp_1,ST-00001,2,In-Store',
    'a2,"2025-04-30 11:00:00 UTC ","",,"closed ", 7 ,,"  ",1,"web, app"',
    '',
    'a3,2025-04-30 12:00:00 UTC,,,open,"1,200.00",cp_3,,"3","say ""hi"""',
]) + "\r\n"
MULTILINE_EFFECTS = "\n".join([
    EFFECT_HEADER,
    'ef-1,a1,,2025-04-30T10:00:00.000Z,setDiscountPerItem,"Two\nlines, one field",1.50',
    'ef-2,a2,cp_2,,acceptCoupon,"",CPN-1',
    'ef-3,a3,,,showNotice,,"tab\there"',
])
SHORT_RECORD = "\n".join([SESSION_HEADER, "b1,2025-04-30,,,open,1,,,1,web", "b2,2025-04-30,,,open,1,,,1"])
WIDE_NAME = "\n".join([EFFECT_HEADER, "ef-9,b1,,,setDiscountPerItem," + "n" * 257 + ",1"])
WIDE_STATE = "\n".join([SESSION_HEADER, "b3,2025-04-30,,,"+ "s" * 41 + ",1,,,1,web"])
FILES = [
    ("inbox/s1.csv", "customer_sessions", T1, GOOD_SESSIONS),
    ("inbox/e1.csv", "effects", T1, MULTILINE_EFFECTS),
    ("inbox/s2.csv", "customer_sessions", T2, SHORT_RECORD),
    ("inbox/e2.csv", "effects", T2, WIDE_NAME),
    ("inbox/s3.csv", "customer_sessions", T2, WIDE_STATE),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "file_name string, file_kind string, delivered_at timestamp_ntz, content string")


def _python_records(content: str) -> list[list[str]]:
    rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    return rows[1:]


def test_conform_fills_only_absent_columns(spark):
    from pyspark.sql import functions as F

    from cartlake.schemas import SESSION_LANDING_SCHEMA

    df = spark.createDataFrame([("z1", None)], "session_id string, state string")
    out = tables.conform_to_schema(
        df, SESSION_LANDING_SCHEMA, {"_file_name": "manual", "_load_ts": F.lit("2025-05-01").cast("timestamp_ntz")}
    ).first()
    assert out.session_id == "z1" and out.state is None and out._file_name == "manual"
    assert out._load_ts == dt.datetime(2025, 5, 1) and out.channel is None


def test_lineage_is_one_stamp_per_batch(spark):
    from cartlake.sources.csv_files import with_lineage

    df = spark.createDataFrame([("a",), ("b",)], "session_id string")
    rows = with_lineage(df, "exports/x.csv").collect()
    assert [r.session_id for r in rows] == ["a", "b"]
    assert {r._file_name for r in rows} == {"exports/x.csv"} and len({r._load_ts for r in rows}) == 1
