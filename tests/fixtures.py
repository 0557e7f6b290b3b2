"""Small hand-built landing tables aimed at each warehouse rule.

All rows are made up for the tests. Every row shares one landing time, so
"keep the latest" falls back to the raw-text tie order.
"""

from __future__ import annotations

import datetime as dt

from cartlake.schemas import EFFECT_LANDING_SCHEMA, SESSION_LANDING_SCHEMA

LOAD_TS = dt.datetime(2025, 4, 15, 0, 0, 0)

# session_id, created, state, total_usd, store id, items, channel
SESSIONS = [
    ("s1", "2025-01-01 00:00:00 UTC", " Closed ", "100.00", None, "2", "ECOM"),
    ("s2", "2025-02-10 09:00:00 UTC", "open", "40", "ST1", "1", "In-Store"),
    ("s2", "2025-02-10 09:05:00 UTC", "closed", "50.005", " ST1 ", "3", "In-Store"),
    ("s3", "2025-03-31 23:59:59.999 UTC", "closed", "0", None, "1", "ecom-store"),
    ("s4", "2025-03-31 23:59:59.9996 UTC", "closed", "70", "ST9", "1", "app"),
    ("s5", "2025-02-01 12:00:00 UTC", "cancelled", "30", "ST2", "2.5", "ecommerce"),
    ("s6", "not a date", None, "n/a", None, " ", None),
    ("s7", "2025-01-15 08:00:00 UTC", "closed", "128", "ST1", "4", "online"),
    ("s8", "2025-01-20 08:00:00 UTC", "closed", "1e3", "  ", "1", "offline"),
    ("s9", "2025-03-01 10:00:00 UTC", "closed", "-5", None, "1", "ecom"),
]

# effect_id, session_fk, effect_type, value; e02 is later than the others.
EFFECTS = [
    ("e01", "s1", "setDiscountPerItem", "10"),
    ("e02", "s1", "setDiscountPerItem", "4"),
    ("e03", "s1", "setDiscountPerAdditionalCost", "2.50"),
    ("e04", "s2", "setDiscountPerItem", "5"),
    ("e05", "s2", " setDiscountPerItem", "1"),
    ("e06", "s2", "ShowBanner", "99"),
    ("e07", "s3", "setDiscountPerItem", "3"),
    ("e08", "s5", "setDiscountPerItem", "7"),
    ("e09", "S7", "SETDISCOUNTPERITEM", "1"),
    ("e10", "s8", "setDiscountPerItem", "free"),
    ("e11", "zz", "setDiscountPerItem", "8"),
    ("e12", "s4", "couponUsed", None),
]


def session_rows():
    return [
        (sid, created, None, None, state, total, None, store, items, channel, "sessions.csv", LOAD_TS)
        for sid, created, state, total, store, items, channel in SESSIONS
    ]


def effect_rows():
    out = []
    for eid, fk, etype, value in EFFECTS:
        created = "2025-01-02T00:00:00.000Z" if eid == "e02" else "2025-01-01T00:00:00.000Z"
        out.append((eid, fk, None, created, etype, None, value, "effects.csv", LOAD_TS))
    return out


def landing_frames(spark):
    return (
        spark.createDataFrame(session_rows(), SESSION_LANDING_SCHEMA),
        spark.createDataFrame(effect_rows(), EFFECT_LANDING_SCHEMA),
    )
