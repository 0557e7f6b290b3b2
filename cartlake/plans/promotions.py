"""Promotion rules: what each grants and earns, and which are applied together.

A rule is the name on an effect record, trimmed, ignoring case. One session can
hold a large share of all effects, so effects are first reduced to one row per
rule and session, which combines map-side; everything after that sees a session
once per rule.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.calendar import is_real_time
from cartlake.functions.text import blank_to_null, match_key
from cartlake.operators.latest import keep_latest
from cartlake.operators.rules import is_closed
from cartlake.plans.effect_reports import EFFECT_ID_TIE_ORDER
from cartlake.plans.silver import discount_of

MONEY_SUM = "decimal(28,2)"


def rules_in_sessions(effects: DataFrame) -> DataFrame:
    """``rule_key, session_key, rule_name, effects, discount``: one row per rule and session.

    Only the latest record of each effect counts. Effects without a name are of
    the rule NULL; ``rule_name`` is the greatest spelling in the session.
    """
    kept = keep_latest(effects, keys={"effect_key": match_key("effect_id")}, order=[*EFFECT_ID_TIE_ORDER, "name"])
    name = blank_to_null("name")
    return kept.groupBy(F.lower(name).alias("rule_key"), match_key("session_fk").alias("session_key")).agg(
        F.max(name).alias("rule_name"),
        F.count(F.lit(1)).alias("effects"),
        F.sum(discount_of("effect_type", "value")).cast(MONEY_SUM).alias("discount"),
    )


def promotion_rule_performance(effects: DataFrame, swd: DataFrame) -> DataFrame:
    """Per rule: effects, sessions reached, how many closed, the discount granted and the closed sessions' net revenue.

    A session reached by several rules counts fully for each. Sessions that
    never landed are reached, but have no state or revenue.
    """
    sessions = swd.select("session_key", "state", F.col("net_revenue").alias("session_net"))
    closed = is_closed("state")
    return rules_in_sessions(effects).join(sessions, "session_key", "left").groupBy("rule_key").agg(
        F.max("rule_name").alias("rule_name"),
        F.sum("effects").alias("effects"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(closed).alias("closed_sessions"),
        F.sum("discount").cast(MONEY_SUM).alias("discount_usd"),
        F.sum(F.when(closed, F.col("session_net"))).cast(MONEY_SUM).alias("net_revenue"),
    ).drop("rule_key")


def promotion_rule_affinity(effects: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of rules applied in the same sessions, and how much more often than chance (``lift``).

    Only rules in at least ``min_share`` of the sessions with any rule take part.
    That bounds their number, and with it the pairs of a single session: rules
    are pruned before any pair is made.
    """
    named = rules_in_sessions(effects).where("rule_key is not null").select("session_key", "rule_key", "rule_name")
    all_sessions = named.agg(F.count_distinct("session_key")).scalar()
    common = named.groupBy("rule_key").agg(F.count(F.lit(1)).alias("reached"), F.max("rule_name").alias("shown")).where(
        F.col("reached") >= all_sessions * F.lit(Decimal(str(min_share))))
    rules = named.join(common, "rule_key").groupBy("session_key").agg(
        F.sort_array(F.collect_list(F.struct("shown", "reached"))).alias("rules"))
    pairs = rules.where(F.size("rules") > 1).select(F.posexplode("rules").alias("place", "a"), "rules").select(
        "a", F.explode(F.slice("rules", F.col("place") + 2, F.size("rules"))).alias("b"))
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))
    return together.select(
        F.col("a.shown").alias("rule_a"), F.col("b.shown").alias("rule_b"), "sessions",
        (F.col("sessions") * all_sessions / (F.col("a.reached") * F.col("b.reached"))).cast("double").alias("lift"))


def promotion_uplift(effects: DataFrame, swd: DataFrame) -> DataFrame:
    """Closing rate and revenue of each rule's sessions beside those of comparable sessions without it.

    Comparable are sessions of one channel, month and number of items. A group
    counts for a rule only if it has sessions of both kinds; what the others do
    is weighted by the group's sessions with the rule. The others' figures are
    the whole group's less those with the rule.
    """
    group = ["channel", "month", "number_of_cart_items"]
    closed, revenue = is_closed("state").cast("int"), F.coalesce("net_revenue", F.lit(0))
    sums = [F.count(F.lit(1)).alias("n"), F.sum("closed").alias("closed"), F.sum("revenue").alias("revenue")]
    sessions = swd.where(is_real_time("created_at")).select(
        "session_key", "channel", F.date_trunc("month", "created_at").alias("month"), "number_of_cart_items",
        F.coalesce(closed, F.lit(0)).alias("closed"), revenue.alias("revenue"))
    rules = rules_in_sessions(effects).where("rule_key is not null")
    names = rules.groupBy("rule_key").agg(F.max("rule_name").alias("rule_name"))
    with_rule = rules.select("rule_key", "session_key").join(sessions, "session_key").groupBy("rule_key", *group).agg(*sums)
    everyone = sessions.groupBy(*group).agg(*sums).select(*[F.col(c).alias(f"all_{c}") for c in [*group, "n", "closed", "revenue"]])
    same = F.lit(True)
    for column in group:
        same = same & F.col(column).eqNullSafe(F.col(f"all_{column}"))
    others = F.col("all_n") - F.col("n")

    def expected(measure: str) -> F.Column:
        return F.sum(F.col("n") * (F.col(f"all_{measure}") - F.col(measure)).cast("double") / others) / F.sum("n")

    compared = with_rule.join(everyone, same).where(others > 0).groupBy("rule_key").agg(
        F.sum("n").alias("sessions"),
        (F.sum("closed") / F.sum("n")).alias("closed_rate"), expected("closed").alias("expected_closed_rate"),
        (F.sum("revenue").cast("double") / F.sum("n")).alias("avg_revenue"), expected("revenue").alias("expected_revenue"))
    return compared.join(names, "rule_key").select(
        "rule_name", "sessions", "closed_rate", "expected_closed_rate", "avg_revenue", "expected_revenue")
