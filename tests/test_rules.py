"""Conversion rules and the hand fixture through silver and gold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlake.functions.parse import parse_amount, parse_count, parse_timestamp
from cartlake.plans import bronze_checks, gold, silver, silver_checks
from tests.fixtures import landing_frames


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()[0]


@pytest.mark.parametrize("text,expected", [
    ("12.345", Decimal("12.35")),
    ("-12.345", Decimal("-12.35")),
    (" 7 ", Decimal("7.00")),
    ("5.", None),
    (".5", None),
    ("+3", Decimal("3.00")),
    ("1e3", None),
    ("$5", None),
    ("1,000.00", None),
    ("", None),
    ("12\r", None),
    ("n/a", None),
    (None, None),
    ("12345678901234567", None),
])
def test_amounts(spark, text, expected):
    assert _one(spark, parse_amount("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("3", 3), (" -1 ", -1), ("", 0), ("  ", 0), ("2.5", None), ("3.0", None),
    ("12345678901", None), ("4\r", None), (None, None),
])
def test_counts(spark, text, expected):
    assert _one(spark, parse_count("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2025-01-05 10:00:00 UTC", dt.datetime(2025, 1, 5, 10)),
    ("2025-01-05T10:00:00Z", dt.datetime(2025, 1, 5, 10)),
    ("2025-01-05 10:00:00+02:00", dt.datetime(2025, 1, 5, 10)),
    ("2025-01-05", dt.datetime(2025, 1, 5)),
    ("2025-03-31 23:59:59.9996 UTC", dt.datetime(2025, 4, 1)),
    ("2025-01-05 10:00:00.1234", dt.datetime(2025, 1, 5, 10, 0, 0, 123000)),
    ("2025-01-05 10:00:00.0005", dt.datetime(2025, 1, 5, 10, 0, 0, 1000)),
    ("", dt.datetime(1900, 1, 1)),
    (" UTC", dt.datetime(1900, 1, 1)),
    ("not a date", None),
    ("2025-01", None),
    ("01/05/2025 10:00", None),
    ("2025-02-30 10:00:00", None),
    ("2025-01-05 10:00:00\r", None),
    (None, None),
])
def test_timestamps(spark, text, expected):
    assert _one(spark, parse_timestamp("v"), text) == expected


def test_timestamp_without_rounding_keeps_microseconds(spark):
    got = _one(spark, parse_timestamp("v", round_to_ms=False), "2025-01-05 10:00:00.1234567")
    assert got == dt.datetime(2025, 1, 5, 10, 0, 0, 123456)


@pytest.fixture(scope="module")
def fixture_tables(spark):
    sessions_raw, effects_raw = landing_frames(spark)
    tables = silver.silver_tables(sessions_raw, effects_raw)
    fact = gold.fact_orders(tables["sessions_with_discounts"])
    return sessions_raw, effects_raw, tables, fact


def test_sessions_with_discounts_per_session(fixture_tables):
    _, _, tables, _ = fixture_tables
    rows = {r.session_id: r for r in tables["sessions_with_discounts"].collect()}
    expected = {
        "s1": ("closed", "100.00", 2, "Online", "6.50", "93.50"),
        "s2": ("closed", "50.01", 3, "Offline", "6.00", "44.01"),
        "s3": ("closed", "0.00", 1, "Offline", "3.00", "-3.00"),
        "s4": ("closed", "70.00", 1, "Offline", "0.00", "70.00"),
        "s5": ("cancelled", "30.00", None, "Online", "7.00", None),
        "s6": (None, None, 0, "Online", "0.00", None),
        "s7": ("closed", "128.00", 4, "Offline", "1.00", "127.00"),
        "s8": ("closed", None, 1, "Online", "0.00", None),
        "s9": ("closed", "-5.00", 1, "Online", "0.00", "-5.00"),
    }
    assert set(rows) == set(expected)
    for sid, (state, total, items, channel, discount, net) in expected.items():
        r = rows[sid]
        assert r.state == state, sid
        assert r.total_usd == (Decimal(total) if total else None), sid
        assert r.number_of_cart_items == items, sid
        assert r.channel == channel, sid
        assert r.discount_amount_usd == Decimal(discount), sid
        assert r.net_revenue == (Decimal(net) if net else None), sid
    assert rows["s6"].created_at is None
    assert rows["s4"].created_at == dt.datetime(2025, 4, 1)


def test_summary_keeps_orphans_and_spellings(fixture_tables):
    _, _, tables, _ = fixture_tables
    summary = {r.session_id: r for r in tables["effects_summary"].collect()}
    assert set(summary) == {"s1", "s2", "s3", "s4", "s5", "S7", "s8", "zz"}
    assert summary["s2"].representative_effect_type == "ShowBanner"
    assert summary["s4"].discount_amount_usd == Decimal("0.00")


def test_fact_and_kpis(fixture_tables):
    _, _, _, fact = fixture_tables
    rows = fact.collect()
    assert len(rows) == 7
    depth = {(r.total_usd, r.discount_amount_usd): r.discount_depth for r in rows}
    assert depth[(Decimal("100.00"), Decimal("6.50"))] == Decimal("0.065000")
    assert depth[(Decimal("50.01"), Decimal("6.00"))] == Decimal("0.119976")
    assert depth[(Decimal("128.00"), Decimal("1.00"))] == Decimal("0.007813")
    kpis = gold.revenue_kpis(fact).first()
    assert (kpis.gmv_sql, kpis.discount_sql, kpis.net_sql) == (
        Decimal("273.01"), Decimal("23.50"), Decimal("256.51"))
    counts = gold.order_counts(fact).first()
    assert (counts.fact_rows, counts.closed_orders) == (7, 6)
    stores = {r.store_integration_id: r.is_online for r in gold.dim_store(fact).collect()}
    assert stores == {"ONLINE": True, "ST1": False, "ST2": False}
    null_keys = [r for r in rows if r.store_integration_id is None]
    assert len(null_keys) == 1 and null_keys[0].channel == "Offline"


def test_checks_on_fixture(spark, fixture_tables):
    sessions_raw, effects_raw, tables, fact = fixture_tables
    anomalies = [r.session_id for r in silver_checks.discount_anomalies(tables["sessions_with_discounts"]).collect()]
    assert sorted(anomalies) == ["s3", "s9"]
    dups = bronze_checks.duplicate_sessions(sessions_raw).collect()
    assert [(r.session_id, r.dup_count) for r in dups] == [("s2", 2)]
    assert bronze_checks.orphan_effects(effects_raw, sessions_raw).first()[0] == 1
    assert silver_checks.orphan_summaries(tables["effects_summary"], tables["customer_sessions"]).first()[0] == 1
    assert silver_checks.net_revenue_mismatches(tables["sessions_with_discounts"]).count() == 0
    star = silver_checks.star_integrity(fact, gold.dim_date(spark), gold.dim_store(fact)).first()
    assert (star.fact_rows, star.missing_date_keys, star.null_store_keys, star.unknown_store_keys) == (7, 0, 1, 0)


def test_bronze_profiles_on_fixture(fixture_tables):
    sessions_raw, effects_raw, _, _ = fixture_tables
    assert tuple(bronze_checks.session_profile(sessions_raw).first()) == (10, 6, 1, Decimal("413.01"))
    assert {row.state: row.cnt for row in bronze_checks.state_mix(sessions_raw).collect()} == {
        " closed": 1, "closed": 6, "open": 1, "cancelled": 1, None: 1}
    assert tuple(bronze_checks.created_range(sessions_raw).first()) == (
        dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 31, 23, 59, 59, 999600))
    assert tuple(bronze_checks.effect_coverage(effects_raw).first()) == (12, 8)
    assert [tuple(row) for row in bronze_checks.top_effect_types(effects_raw, 4).collect()] == [
        ("setDiscountPerItem", 8), (" setDiscountPerItem", 1), ("ShowBanner", 1), ("couponUsed", 1)]
    # 'free' and a missing value are no amounts; a leading space makes another type.
    assert tuple(bronze_checks.value_quality(effects_raw).first()) == (8, 2)


def test_silver_profiles_on_fixture(fixture_tables):
    _, _, tables, _ = fixture_tables
    sessions = tables["customer_sessions"]
    assert {tuple(row) for row in silver_checks.state_channel_mix(sessions).collect()} == {
        ("closed", "Online", 3), ("closed", "Offline", 4), ("cancelled", "Online", 1), (None, "Online", 1)}
    # The last start is rounded into the next day.
    assert tuple(silver_checks.totals(sessions).first()) == (dt.datetime(2025, 1, 1), dt.datetime(2025, 4, 1), 7, Decimal("373.01"))
    assert tuple(silver_checks.null_profile(sessions).first()) == (1, 1, 2, 1)
    assert [row.session_id for row in silver_checks.newest(sessions, 2).collect()] == ["s4", "s3"]


def test_mismatch_check_finds_raised_net(fixture_tables):
    _, _, tables, _ = fixture_tables
    swd = tables["sessions_with_discounts"]
    bumped = swd.withColumn(
        "net_revenue",
        F.when(F.col("session_id").isin("s1", "s5"), F.coalesce("net_revenue", F.lit(0)) + 1)
        .otherwise(F.col("net_revenue")),
    )
    found = [r.session_id for r in silver_checks.net_revenue_mismatches(bumped).collect()]
    # s5 is not closed, so its recomputation is NULL and the check cannot see it.
    assert found == ["s1"]


def test_dim_date_has_quarter_days(spark):
    dates = gold.dim_date(spark).collect()
    assert len(dates) == 90
    first = min(dates, key=lambda r: r.date_key)
    assert (first.date_key, first.month_name, first.quarter) == (20250101, "January", 1)


def test_result_does_not_depend_on_partitioning(fixture_tables):
    sessions_raw, effects_raw, tables, _ = fixture_tables
    shuffled = silver.silver_tables(sessions_raw.repartition(7), effects_raw.repartition(5).orderBy(F.rand(3)))
    for name in tables:
        a = silver.public(tables[name], silver.PUBLIC_COLUMNS[name])
        b = silver.public(shuffled[name], silver.PUBLIC_COLUMNS[name])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_layers_reconcile_over_the_fixture(fixture_tables):
    landed, _, tables, _ = fixture_tables
    counts = silver_checks.layer_reconciliation(
        landed, tables["customer_sessions"], tables["sessions_with_discounts"], tables["effects_summary"]).first()
    # Ten records of nine sessions; effects name seven of them and one that never landed.
    assert tuple(counts) == (9, 9, 9, 8)
