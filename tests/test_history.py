"""What was known when, and daily runs that stop and start again."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cartlake.plans import gold, silver, versions
from cartlake.schemas import EFFECT_COLUMNS, EFFECT_LANDING_SCHEMA, SESSION_COLUMNS, SESSION_LANDING_SCHEMA
from cartlake.sources import tables
from cartlake.streaming.streams import INBOX_SCHEMA
from tests.fixtures import landing_frames

DAY = dt.datetime(2025, 2, 1, 2)


def _session(number: str, days: float, state: str, total: str = "10", created: str = "2025-01-31 10:00:00 UTC") -> tuple:
    return (number, created, None, None, state, total, None, "ST1", "1", "store", "s.csv", DAY + dt.timedelta(days=days))


def test_versions_of_a_session(spark):
    rows = [
        _session("a", 0, "open"), _session("A ", 1, " OPEN", "10.00"),  # the same values, written otherwise
        _session("a", 2, "closed"), _session("a", 2, "open"),  # one batch: the greater text counts, 'open'
        _session("a", 3, "closed"), _session("a", 4, "open"), _session("A", 5, "open"),
        _session("b", 1, "n/a", created="never"),
    ]
    found = versions.session_versions(spark.createDataFrame(rows, SESSION_LANDING_SCHEMA)).collect()
    assert sorted((row.session_id, (row.valid_from - DAY).days, row.valid_to and (row.valid_to - DAY).days, row.state) for row in found) == [
        ("A", 0, 3, "open"), ("A", 3, 4, "closed"), ("A", 4, None, "open"), ("b", 1, None, "n/a")]


def _random_history(spark, seed: int):
    draw = random.Random(seed)

    def when() -> dt.datetime:
        return DAY + dt.timedelta(days=draw.randrange(9), hours=draw.choice([0, 0, 5]))

    sessions = [(f"s{draw.randrange(25)}" + draw.choice(["", " "]), draw.choice(["2025-02-01", "2025-03-31 23:59:59.9996", "2025-01-01", "x", " "]),
                 None, None, draw.choice(["open", "closed", "Closed ", None]), draw.choice(["5", "7.5", "n/a", None]), None, None, "1", "web", "s", when())
                for _ in range(150)]
    effects = [(f"e{draw.randrange(80)}", f"S{draw.randrange(28)}", None, None, draw.choice(["setDiscountPerItem", "setDiscountPerAdditionalCost", None]),
                None, draw.choice(["1", "2.25", "free"]), "e", when() + dt.timedelta(days=draw.choice([0, 3]))) for _ in range(150)]
    return spark.createDataFrame(sessions, SESSION_LANDING_SCHEMA), spark.createDataFrame(effects, EFFECT_LANDING_SCHEMA)


def test_each_day_equals_a_rebuild_of_that_evening(spark):
    sessions_raw, effects_raw = (df.cache() for df in _random_history(spark, 4))
    history = versions.session_versions(sessions_raw).cache()
    rows = versions.quarter_restatements(sessions_raw, effects_raw).orderBy("landing_date").collect()
    assert len(rows) == 12 and rows[0].fact_rows < rows[-1].fact_rows
    for row in rows[::3] + rows[-1:]:
        by_then = F.to_date("_load_ts") <= F.lit(row.landing_date)
        built = silver.silver_tables(sessions_raw.where(by_then), effects_raw.where(by_then))
        fact = gold.fact_orders(built["sessions_with_discounts"])
        assert tuple(row)[1:] == (*gold.order_counts(fact).first(), *gold.revenue_kpis(fact).first())
        known = versions.sessions_as_of(history, f"{row.landing_date} 23:59:59").select(versions.VERSIONED_COLUMNS)
        expected = built["customer_sessions"].select(versions.VERSIONED_COLUMNS)
        assert known.exceptAll(expected).count() == expected.exceptAll(known).count() == 0


def test_no_records_no_versions(spark):
    sessions_raw, effects_raw = (df.limit(0) for df in landing_frames(spark))
    assert versions.session_versions(sessions_raw).count() == 0
    assert versions.quarter_restatements(sessions_raw, effects_raw).count() == 0


def _deliveries(spark):
    # Made-up deliveries over three days; the second day's only file has a record that is too short.
    sessions, effects = ",".join(SESSION_COLUMNS), ",".join(EFFECT_COLUMNS)
    rows = [
        ("s-1", "customer_sessions", dt.datetime(2025, 5, 1, 3), f"{sessions}\nS2,2025-02-10 09:05:00 UTC,2025-02-11,,closed,55,,ST1,3,store\n"),
        ("e-1", "effects", dt.datetime(2025, 5, 1, 9), f"{effects}\ne20,s2,,2025-02-10,setDiscountPerItem,,2\ne20,s2,,2025-02-10,setDiscountPerItem,,2\n"),
        ("s-2", "customer_sessions", dt.datetime(2025, 5, 2), f"{sessions}\nn1,2025-02-10\n"),
        ("s-3", "customer_sessions", dt.datetime(2025, 5, 3), f"{sessions}\nn2,2025-02-10,,,closed,100,,ST1,3,store\n"),
        ("e-3", "effects", dt.datetime(2025, 5, 3, 1), effects),
        ("x-4", "invoices", dt.datetime(2025, 5, 4), "a,b"),
    ]
    return spark.createDataFrame(rows, INBOX_SCHEMA)
