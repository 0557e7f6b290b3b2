"""Business rules of the silver and gold layers, as column expressions.

Each rule is a plain expression so it lands inside the projection that uses it
and stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.text import blank_to_null

DISCOUNT_TYPES = ("setDiscountPerItem", "setDiscountPerAdditionalCost")

QUARTER_START = "2025-01-01"
QUARTER_END = "2025-04-01"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_channel(raw_channel: str | Column, raw_store_id: str | Column) -> Column:
    """'Offline' or 'Online' from the free-text channel; never NULL.

    First match wins, ignoring case: contains 'store' -> Offline; contains
    'ecom' -> Online; no store id -> Online; otherwise Offline. The words
    'online' and 'offline' themselves carry no meaning here.
    """
    channel = F.lower(F.coalesce(_col(raw_channel), F.lit("")))
    return (
        F.when(channel.contains("store"), F.lit("Offline"))
        .when(channel.contains("ecom"), F.lit("Online"))
        .when(blank_to_null(raw_store_id).isNull(), F.lit("Online"))
        .otherwise(F.lit("Offline"))
    )


def is_closed(state: str | Column = "state") -> Column:
    return _col(state) == F.lit("closed")


def net_revenue(total: str | Column = "total_usd", discount: str | Column = "discount_amount_usd",
                state: str | Column = "state") -> Column:
    """Closed sessions: total minus discount (missing discount is 0); else NULL."""
    return F.when(is_closed(state), _col(total) - F.coalesce(_col(discount), F.lit(0).cast("decimal(18,2)")))


def discount_depth(total: str | Column = "total_usd", discount: str | Column = "discount_amount_usd",
                   state: str | Column = "state") -> Column:
    """Closed sessions with a positive total: discount / total (not capped); else NULL."""
    return F.when(is_closed(state) & (_col(total) > F.lit(0)), _col(discount) / _col(total))


def store_key(store_id: str | Column = "store_integration_id", channel: str | Column = "channel") -> Column:
    """Trimmed store id; 'ONLINE' for an online session without one; else NULL."""
    return F.coalesce(
        blank_to_null(store_id), F.when(_col(channel) == F.lit("Online"), F.lit("ONLINE"))
    )


def in_period(ts: str | Column = "created_at", start: str = QUARTER_START, end: str = QUARTER_END) -> Column:
    """Half-open ``[start, end)`` test on a time; NULL times are outside."""
    ts = _col(ts)
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def filter_period(df: DataFrame, ts: str = "created_at", start: str = QUARTER_START,
                  end: str = QUARTER_END) -> DataFrame:
    """Rows whose ``ts`` lies in ``[start, end)``; the bare-column range reaches the scan."""
    return df.where(in_period(ts, start, end))


def is_discount_type(effect_type: str | Column) -> Column:
    """Space-trimmed effect type is one of the discount types, ignoring case."""
    return F.lower(F.trim(_col(effect_type))).isin([t.lower() for t in DISCOUNT_TYPES])
