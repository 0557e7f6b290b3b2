"""Declared schemas and column widths of every layer.

Landing (bronze) tables are all text plus two lineage columns. Widths are the
declared maximum lengths in UTF-16 code units; they are checked explicitly
because Parquet does not enforce them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of a delivered customer-sessions CSV file, with declared widths.
SESSION_FILE_WIDTHS = {
    "session_id": 64,
    "created": 64,
    "closedAt": 64,
    "cancelledAt": 64,
    "state": 40,
    "total_usd": 50,
    "customer_profile_fk": 64,
    "store_integration_id": 64,
    "number_of_cart_items": 50,
    "channel": 64,
}

# Column order of a delivered effects CSV file, with widths as landed in bronze.
EFFECT_FILE_WIDTHS = {
    "effect_id": 64,
    "session_fk": 64,
    "customer_profile_fk": 64,
    "created_ts": 64,
    "effect_type": 128,
    "name": 256,
    "value": 128,
}

FILE_NAME_WIDTH = 260

SESSION_COLUMNS = list(SESSION_FILE_WIDTHS)
EFFECT_COLUMNS = list(EFFECT_FILE_WIDTHS)
COUPON_COLUMNS = ["redemption_id", "coupon_code", "customer_profile_fk", "session_fk", "redeemed_ts"]
LINEAGE_COLUMNS = ["_file_name", "_load_ts"]

FILE_KINDS = {
    "customer_sessions": SESSION_FILE_WIDTHS,
    "effects": EFFECT_FILE_WIDTHS,
}


def landing_schema(widths: dict[str, int]) -> T.StructType:
    """All-text landing schema for a file layout, plus the lineage columns."""
    fields = [
        T.StructField(name, T.StringType(), True, {"max_width": width})
        for name, width in widths.items()
    ]
    fields.append(T.StructField("_file_name", T.StringType(), False, {"max_width": FILE_NAME_WIDTH}))
    fields.append(T.StructField("_load_ts", T.TimestampNTZType(), False))
    return T.StructType(fields)


SESSION_LANDING_SCHEMA = landing_schema(SESSION_FILE_WIDTHS)
EFFECT_LANDING_SCHEMA = landing_schema(EFFECT_FILE_WIDTHS)

SILVER_SESSIONS_COLUMNS = [
    "session_id",
    "created_at",
    "state",
    "total_usd",
    "number_of_cart_items",
    "store_integration_id",
    "channel",
    "_src_load_ts",
]

EFFECTS_SUMMARY_COLUMNS = [
    "session_id",
    "discount_amount_usd",
    "representative_effect_type",
    "_src_load_ts",
]

SESSIONS_WITH_DISCOUNTS_COLUMNS = [
    "session_id",
    "created_at",
    "state",
    "number_of_cart_items",
    "store_integration_id",
    "channel",
    "total_usd",
    "discount_amount_usd",
    "net_revenue",
    "discount_depth",
    "_src_load_ts",
]

FACT_ORDERS_COLUMNS = [
    "date_key",
    "store_integration_id",
    "channel",
    "state",
    "items",
    "total_usd",
    "discount_amount_usd",
    "net_revenue",
    "discount_depth",
]

# Declared silver contract: required columns and text widths per table.
SILVER_CONTRACT = {
    "customer_sessions": {
        "not_null": ["session_id", "_src_load_ts"],
        "max_width": {"session_id": 64, "state": 20, "store_integration_id": 64, "channel": 10},
    },
    "effects_summary": {
        "not_null": ["session_id", "discount_amount_usd", "_src_load_ts"],
        "max_width": {"session_id": 64, "representative_effect_type": 128},
    },
    "sessions_with_discounts": {
        "not_null": ["session_id", "_src_load_ts"],
        "max_width": {"session_id": 64, "state": 20, "store_integration_id": 64, "channel": 10},
    },
}
