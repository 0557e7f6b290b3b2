"""Revenue, effect and history reports against rows computed by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cartlake.plans import effect_reports, history, reports
from cartlake.schemas import EFFECT_LANDING_SCHEMA, SESSION_LANDING_SCHEMA

FACT = ("date_key int, store_integration_id string, channel string, state string, items int, total_usd decimal(18,2), "
        "discount_amount_usd decimal(18,2), net_revenue decimal(18,2), discount_depth decimal(18,6)")
LANDED = dt.datetime(2025, 2, 1, 2)


def _order(day: int, store: str | None, total: int, discount: int, channel: str = "Offline", state: str = "closed") -> tuple:
    closed = state == "closed"
    return (day, store, channel, state, 1, D(total), D(discount), D(total - discount) if closed else None, D(discount) / D(total) if closed else None)


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame([
        _order(20250105, "ST1", 100, 10), _order(20250105, "st1 ", 50, 0), _order(20250109, "ST1", 40, 20), _order(20250301, "ST1", 10, 0),
        _order(20250105, "ST1", 999, 5, state="open"), _order(20250210, "ONLINE", 80, 2, "Online"), _order(20250210, None, 7, 0),
    ], FACT)


def test_store_reports(fact):
    # One store in two spellings, shown by the greater one.
    days = reports.store_day_over_day(fact).where("store_integration_id = 'st1 '").orderBy("date_key").collect()
    assert [tuple(row)[1:] for row in days] == [
        (20250105, D(140), None, None, None), (20250109, D(20), 20250105, D(140), D(-120)), (20250301, D(10), 20250109, D(20), D(-10))]
    week = reports.store_trailing_week_net(fact).where("store_integration_id = 'st1 '").orderBy("date_key").collect()
    assert [row.net_7d for row in week] == [D(140), D(160), D(10)]
    assert {tuple(row) for row in reports.store_month_pivot(fact).collect()} == {
        ("st1 ", D(160), None, D(10)), ("ONLINE", None, D(78), None)}


def test_month_and_band_reports(fact):
    assert {tuple(row) for row in reports.month_channel_rollup(fact).collect()} == {
        ("month_channel", 1, "Offline", 4, D(190), D(160)), ("month_channel", 2, "Offline", 1, D(7), D(7)),
        ("month_channel", 2, "Online", 1, D(80), D(78)), ("month_channel", 3, "Offline", 1, D(10), D(10)),
        ("month", 1, None, 4, D(190), D(160)), ("month", 2, None, 2, D(87), D(85)), ("month", 3, None, 1, D(10), D(10)),
        ("total", None, None, 7, D(287), D(255))}
    assert {tuple(row) for row in reports.discount_depth_bands(fact).collect()} == {
        ("Offline", "0", 3, D(0)), ("Offline", "10-20%", 1, D(10)), ("Offline", "50-100%", 1, D(20)), ("Online", "0-5%", 1, D(2))}


def _effect(number: str, session: str, kind: str, value: str, profile: str | None = None, hours: int = 0) -> tuple:
    return (number, session, profile, None, kind, None, value, "effects.csv", LANDED + dt.timedelta(hours=hours))


def test_effect_reports(spark):
    effects = spark.createDataFrame([
        _effect("e1", "s1", "acceptCoupon", " cpn-a"), _effect("e2", "S1 ", "acceptCoupon", "CPN-A"), _effect("e3", "s2", " acceptcoupon", "cpn-a"),
        _effect("e4", "gone", "acceptCoupon", "B"), _effect("e5", "s1", "addLoyaltyPoints", " 10", " P1 "),
        _effect("e6", "s1", "addLoyaltyPoints", "5", "p1"), _effect("e7", "s1", "addLoyaltyPoints", "many", "p1"),
        _effect("e8", "s1", "showNotice", "1"), _effect("E8", "s1", "showNotice", "2", hours=1), _effect("e8", "s1", "showNotice", "2", hours=2),
    ], EFFECT_LANDING_SCHEMA)
    sessions = spark.createDataFrame([("s1", "closed"), ("s2", "open")], "session_key string, state string")
    assert {tuple(row) for row in effect_reports.coupon_code_usage(effects, sessions).collect()} == {("CPN-A", 3, 2, 1), ("B", 1, 1, 0)}
    assert [tuple(row) for row in effect_reports.loyalty_points_by_profile(effects).collect()] == [("p1", 2, 15)]
    assert [tuple(row) for row in effect_reports.redelivered_effect_changes(effects).collect()] == [("e8", 3, 2, "2")]


def test_history_reports(spark):
    def landed(number: str, state: str, days: int, created: str = "2025-01-31 23:00:00 UTC") -> tuple:
        return (number, created, None, None, state, "1", None, None, "1", "web", "s.csv", LANDED + dt.timedelta(days=days))

    rows = spark.createDataFrame([
        landed("a", "open", 0), landed("A", "Closed", 3), landed("b", "open", 2), landed("b", "open", 4), landed("c", "open", 0, "never"),
    ], SESSION_LANDING_SCHEMA)
    # 'b' came again unchanged, so it wasn't restated.
    assert {tuple(row) for row in history.session_state_transitions(rows).collect()} == {("open", "closed", 1, 1), ("open", "open", 2, 0)}
    assert {tuple(row) for row in history.landing_lateness_profile(rows).collect()} == {(1, 1), (3, 1)}
