"""Coupon redemptions, from the coupon service's own export.

A few codes have most of the uses, and a till card can stand for many
customers. Uses are therefore reduced to one row per code and profile first,
which combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.calendar import is_real_time
from cartlake.functions.parse import parse_timestamp
from cartlake.functions.text import blank_to_null, match_key
from cartlake.operators.latest import keep_latest
from cartlake.plans.identity import profile_of

REDEMPTION_TIE_ORDER = ["_load_ts", "redeemed_ts", "coupon_code", "customer_profile_fk", "session_fk"]


def coupon_uses(redemptions: DataFrame) -> DataFrame:
    """``coupon_code, profile, used_at`` of every redemption's latest record that names a code and a profile."""
    kept = keep_latest(redemptions, keys={"redemption_key": match_key("redemption_id")}, order=REDEMPTION_TIE_ORDER)
    return kept.select(
        F.upper(blank_to_null("coupon_code")).alias("coupon_code"), profile_of("customer_profile_fk").alias("profile"),
        parse_timestamp("redeemed_ts").alias("used_at"),
    ).where("coupon_code is not null and profile is not null")


def coupon_redemption_lag(redemptions: DataFrame) -> DataFrame:
    """Per code: profiles, how many came back, their later uses, and the days between these and the first use.

    A lag is the distance between two dates, so the sum over a profile's later
    uses follows from its number of uses, the sum of their dates and the first date.
    """
    day = F.unix_date(F.to_date("used_at"))
    profiles = coupon_uses(redemptions).where(is_real_time("used_at")).groupBy("coupon_code", "profile").agg(
        (F.count(F.lit(1)) - 1).alias("later"), F.min(day).alias("first"), F.max(day).alias("last"), F.sum(day).alias("days"))
    lags = F.col("days") - F.col("first") * (F.col("later") + 1)
    returned = F.col("later") > 0
    return profiles.groupBy("coupon_code").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_if(returned).alias("returning_profiles"),
        F.sum("later").alias("later_uses"),
        F.try_divide(F.sum(lags), F.sum("later")).alias("avg_lag_days"),
        F.max(F.when(returned, F.col("last") - F.col("first"))).alias("max_lag_days"),
    )


def coupon_recommendations(redemptions: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` codes per profile that it lacks, by how many profiles have them together with one of its own.

    Each code has a list of all others, the most common company first. Of its
    k codes' lists a profile needs only the first k + ``most`` places: what
    stands before a suggestion is either its own or a better suggestion.
    """
    owned = coupon_uses(redemptions).select("profile", "coupon_code").distinct()
    profiles = owned.groupBy("profile").agg(F.collect_list("coupon_code").alias("codes"))
    pairs = profiles.select(F.explode("codes").alias("code"), "codes").select(
        "code", F.explode("codes").alias("other")).where("code <> other")
    bonds = pairs.groupBy("code", "other").agg(F.count(F.lit(1)).alias("bond"))
    company = bonds.groupBy("code").agg(F.sort_array(F.collect_list(F.struct((-F.col("bond")).alias("rank"), "other"))).alias("company"))
    needed = profiles.select("profile", F.explode("codes").alias("code"), (F.size("codes") + most).alias("places"))
    offered = needed.join(company, "code").select("profile", F.inline(F.slice("company", F.lit(1), F.col("places")))).select(
        "profile", F.col("other").alias("coupon_code"), (-F.col("rank")).alias("score"))
    # Codes a profile has come back without a score, so no join is needed to take them out.
    best = offered.unionByName(owned.withColumn("score", F.lit(None).cast("bigint"))).groupBy("profile", "coupon_code").agg(
        F.max("score").alias("score"), F.bool_or(F.col("score").isNull()).alias("has"))
    position = F.row_number().over(Window.partitionBy("profile").orderBy(F.desc("score"), "coupon_code"))
    return best.where(~F.col("has")).select(
        F.col("profile").alias("customer_profile_fk"), position.alias("position"), "coupon_code", "score").where(F.col("position") <= most)
