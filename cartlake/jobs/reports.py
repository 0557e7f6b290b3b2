"""Jobs: revenue, store, customer, effect and history reports, and the predictive reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.config import configure
from cartlake.jobs.common import open_warehouse
from cartlake.plans import coupons, customers, effect_reports, history, identity, models, promotions, reports
from cartlake.plans.silver import PUBLIC_COLUMNS, public
from cartlake.sources import landing


def daily_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, closed orders, gross value, discounts and net revenue by channel (quarter)."""
    return reports.daily_channel_revenue(open_warehouse(spark, data_dir).fact)


def store_net_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by quarter net revenue of closed orders."""
    return reports.store_net_revenue_rank(open_warehouse(spark, data_dir).fact)


def store_trailing_week_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day, net revenue of the day and of the trailing seven days."""
    return reports.store_trailing_week_net(open_warehouse(spark, data_dir).fact)


def store_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, change in daily net revenue from the previous trading day."""
    return reports.store_day_over_day(open_warehouse(spark, data_dir).fact)


def month_channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter revenue by month and channel, with subtotals and a grand total."""
    return reports.month_channel_rollup(open_warehouse(spark, data_dir).fact)


def store_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store by month net revenue matrix for the quarter."""
    return reports.store_month_pivot(open_warehouse(spark, data_dir).fact)


def discount_depth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of closed-order discount depth per channel."""
    return reports.discount_depth_bands(open_warehouse(spark, data_dir).fact)


def basket_size_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-session revenue by number of cart items."""
    return reports.basket_size_revenue(open_warehouse(spark, data_dir).swd)


def store_basket_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed sessions and net revenue per store, month and cart-size band."""
    return reports.store_basket_mix(open_warehouse(spark, data_dir).swd)


def hourly_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and closed sessions by hour of day and channel."""
    return reports.hourly_channel_profile(open_warehouse(spark, data_dir).sessions)


def cancellation_rate_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of finished sessions that were cancelled, per store key."""
    return reports.cancellation_rate_by_store(open_warehouse(spark, data_dir).swd)


def open_session_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of sessions still open at the end of the landed history, by channel."""
    return reports.open_session_aging(open_warehouse(spark, data_dir).sessions)


def store_key_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ids that appear under more than one spelling."""
    return reports.store_key_spelling_conflicts(open_warehouse(spark, data_dir).sessions)


def customer_profile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer profile: sessions, closed sessions and net revenue."""
    return reports.customer_profile_revenue(open_warehouse(spark, data_dir).swd)


def customer_monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of customers by month of their first closed session."""
    return reports.customer_monthly_cohorts(open_warehouse(spark, data_dir).swd)


def approx_distinct_profiles_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customer profiles per store."""
    return reports.approx_distinct_profiles_per_store(open_warehouse(spark, data_dir).swd)


def approx_net_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closed net revenue per channel."""
    return reports.approx_net_revenue_quantiles(open_warehouse(spark, data_dir).swd)


def stratified_session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-percent sample of sessions with discounts, drawn per channel."""
    wh = open_warehouse(spark, data_dir)
    return reports.stratified_sample(public(wh.swd, PUBLIC_COLUMNS["sessions_with_discounts"]), "channel")


def effect_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct effects, sessions reached and summed value per effect type."""
    return effect_reports.effect_type_usage(open_warehouse(spark, data_dir).effects_raw)


def coupon_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses of each coupon code and how often its session closed."""
    wh = open_warehouse(spark, data_dir)
    return effect_reports.coupon_code_usage(wh.effects_raw, wh.sessions)


def loyalty_points_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty points granted per customer profile."""
    return effect_reports.loyalty_points_by_profile(open_warehouse(spark, data_dir).effects_raw)


def effects_per_session_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of effect records per session."""
    return effect_reports.effects_per_session_histogram(open_warehouse(spark, data_dir).effects_raw)


def heavy_hitter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions holding an outsized share of effect records."""
    return effect_reports.heavy_hitter_sessions(open_warehouse(spark, data_dir).effects_raw)


def redelivered_effect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects delivered more than once whose value changed."""
    return effect_reports.redelivered_effect_changes(open_warehouse(spark, data_dir).effects_raw)


def discount_stacking_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, discount dropped by the one-per-type rule versus summing every effect."""
    return effect_reports.discount_stacking_gap(open_warehouse(spark, data_dir).effects_raw)


def effect_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects per type and delay band after their session's start."""
    wh = open_warehouse(spark, data_dir)
    return effect_reports.effect_latency_profile(wh.effects_raw, wh.sessions)


def promotion_rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per promotion rule: sessions reached and closed, discount granted, net revenue."""
    wh = open_warehouse(spark, data_dir)
    return promotions.promotion_rule_performance(wh.effects_raw, wh.swd)


def promotion_rule_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion rules applied in the same sessions more, or less, often than chance."""
    return promotions.promotion_rule_affinity(open_warehouse(spark, data_dir).effects_raw)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought."""
    return customers.customer_rfm_scores(open_warehouse(spark, data_dir).swd)


def shared_profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles in use at two stores at the same time."""
    return customers.shared_profile_alerts(open_warehouse(spark, data_dir).sessions)


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing rate and revenue of each rule's sessions beside comparable ones without it."""
    wh = open_warehouse(spark, data_dir)
    return promotions.promotion_uplift(wh.effects_raw, wh.swd)


def abandoned_basket_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned baskets by channel and days of the customer's next purchase."""
    return customers.abandoned_basket_recovery(open_warehouse(spark, data_dir).sessions)


def store_peak_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most sessions in progress at one moment, per store and day."""
    return customers.store_peak_sessions(open_warehouse(spark, data_dir).sessions)


def coupon_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five coupon codes for each customer, by what others use together."""
    configure(spark)
    return coupons.coupon_recommendations(landing.coupon_landing(spark, data_dir))


def coupon_redemption_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a profile's first and later uses, per coupon code."""
    configure(spark)
    return coupons.coupon_redemption_lag(landing.coupon_landing(spark, data_dir))


def session_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First landed state against final state, with restated sessions."""
    return history.session_state_transitions(open_warehouse(spark, data_dir).sessions_raw)


def landing_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of days between session start and first landing."""
    return history.landing_lateness_profile(open_warehouse(spark, data_dir).sessions_raw)


def session_duration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed sessions per channel and time-to-close band."""
    return history.session_duration_bands(open_warehouse(spark, data_dir).sessions_raw)


def profile_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer profiles linked through shared sessions, as connected components."""
    wh = open_warehouse(spark, data_dir)
    return identity.profile_identity_components(wh.sessions_raw, wh.effects_raw)


def cancellation_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each open session ending cancelled, from a model of finished sessions."""
    return models.cancellation_propensity(open_warehouse(spark, data_dir).swd)


def daily_store_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-week daily net revenue forecast per store after the landed history."""
    wh = open_warehouse(spark, data_dir)
    return models.daily_store_revenue_forecast(wh.swd, models.history_end(wh.sessions_raw))
