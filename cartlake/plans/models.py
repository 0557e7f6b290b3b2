"""Predictive reports: cancellation propensity of open sessions, and store revenue forecasts.

Propensity is a Spark ML logistic regression trained on finished sessions
(closed or cancelled); training runs distributed over the session rows.

The forecast fits one small least-squares model per store (level, trend and
day-of-week effects) on that store's per-day net revenue. Rows are aggregated
to one per store and day before the per-store fit, so each group is bounded by
the number of days in the history, whatever the order volume.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.config import new_work_dir
from cartlake.functions.calendar import is_real_time
from cartlake.functions.text import match_key
from cartlake.operators.rules import store_key

FEATURES = [
    "f_online",
    "f_total",
    "f_total_missing",
    "f_items",
    "f_items_missing",
    "f_discount",
    "f_discount_share",
    "f_has_store",
    "f_has_profile",
    "f_hour",
    "f_weekend",
]


def session_features(swd: DataFrame) -> DataFrame:
    """Numeric features of sessions with discounts (no label leakage: state is not used)."""
    total = F.col("total_usd").cast("double")
    created = F.when(is_real_time("created_at"), F.col("created_at"))
    return swd.select(
        "session_id", "channel", "state", "created_at",
        (F.col("channel") == "Online").cast("double").alias("f_online"),
        F.coalesce(total, F.lit(0.0)).alias("f_total"),
        total.isNull().cast("double").alias("f_total_missing"),
        F.coalesce(F.col("number_of_cart_items").cast("double"), F.lit(0.0)).alias("f_items"),
        F.col("number_of_cart_items").isNull().cast("double").alias("f_items_missing"),
        F.col("discount_amount_usd").cast("double").alias("f_discount"),
        F.when(total > 0, F.col("discount_amount_usd").cast("double") / total).otherwise(0.0)
        .alias("f_discount_share"),
        F.col("store_integration_id").isNotNull().cast("double").alias("f_has_store"),
        (F.trim(F.coalesce("customer_profile_fk", F.lit(""))) != F.lit("")).cast("double").alias("f_has_profile"),
        F.coalesce(F.hour(created).cast("double"), F.lit(-1.0)).alias("f_hour"),
        F.coalesce(F.dayofweek(created).isin(1, 7).cast("double"), F.lit(0.0)).alias("f_weekend"),
    )


def propensity_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def finished_sessions(features: DataFrame) -> DataFrame:
    """Training rows: closed (label 0) or cancelled (label 1) sessions."""
    return features.where(F.col("state").isin("closed", "cancelled")).withColumn(
        "label", (F.col("state") == "cancelled").cast("double")
    )


def cancellation_propensity(swd: DataFrame) -> DataFrame:
    """Probability that each open session ends cancelled rather than closed."""
    # Scaling, regression and scoring each read the features; write them once.
    path = new_work_dir(swd.sparkSession, "session-features")
    session_features(swd).write.parquet(path)
    features = swd.sparkSession.read.parquet(path)
    model = propensity_pipeline().fit(finished_sessions(features))
    scored = model.transform(features.where(F.col("state") == "open"))
    return scored.select(
        "session_id", "channel", "created_at",
        vector_to_array("probability")[1].alias("p_cancelled"),
    )


def store_daily_series(swd: DataFrame, end: str) -> DataFrame:
    """Closed-session net revenue per store key and day, missing days as 0.

    The series end with the last day on which any session started, ``end`` at the
    latest: days between it and ``end`` say nothing about revenue.
    """
    rows = swd.where((F.col("state") == "closed") & is_real_time("created_at")).withColumn(
        "_key", store_key("store_integration_id", "channel")
    ).where(F.col("_key").isNotNull() & (F.to_date("created_at") <= F.lit(end).cast("date")))
    daily = rows.groupBy(match_key("_key").alias("store_key_match"), F.to_date("created_at").alias("day")).agg(
        F.max("_key").alias("_spelling"),
        F.sum(F.coalesce("net_revenue", F.lit(0))).cast("double").alias("net"),
    )
    stores = daily.groupBy("store_key_match").agg(
        F.max("_spelling").alias("store_key"), F.min("day").alias("_first")
    )
    started = F.to_date("created_at")
    last = swd.where(is_real_time("created_at") & (started <= F.lit(end).cast("date"))).agg(F.max(started)).scalar()
    spine = stores.select("store_key_match", "store_key", F.explode(F.sequence("_first", last)).alias("day"))
    return spine.join(daily.drop("_spelling"), ["store_key_match", "day"], "left").select(
        "store_key", "day", F.coalesce("net", F.lit(0.0)).alias("net")
    )


FORECAST_SCHEMA = "store_key string, forecast_date date, net_forecast double"


def _design(days: pd.Series, origin: pd.Timestamp) -> np.ndarray:
    t = (pd.to_datetime(days) - origin).dt.days.to_numpy(dtype=float)
    dow = pd.to_datetime(days).dt.dayofweek.to_numpy()
    cols = [np.ones_like(t), t / 7.0] + [(dow == d).astype(float) for d in range(1, 7)]
    return np.column_stack(cols)


def fit_and_forecast(history: pd.DataFrame, horizon: int, end: str | None = None, ridge: float = 1.0) -> pd.DataFrame:
    """Ridge fit of level + weekly trend + day-of-week effects; ``horizon`` days after ``end`` or the history."""
    history = history.sort_values("day")
    origin = pd.to_datetime(history["day"]).min()
    x = _design(history["day"], origin)
    y = history["net"].to_numpy(dtype=float)
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 0.0
    coef = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    last = pd.to_datetime(end or history["day"].max())
    future = pd.Series(pd.date_range(last + pd.Timedelta(days=1), periods=horizon, freq="D"))
    forecast = _design(future, origin) @ coef
    return pd.DataFrame({
        "store_key": history["store_key"].iloc[0],
        "forecast_date": future.dt.date,
        "net_forecast": forecast,
    })


def daily_store_revenue_forecast(swd: DataFrame, end: str, horizon: int = 14) -> DataFrame:
    """Per store, forecast daily net revenue for the ``horizon`` days after ``end``."""
    series = store_daily_series(swd, end)
    return series.groupBy("store_key").applyInPandas(
        lambda pdf: fit_and_forecast(pdf, horizon, end), FORECAST_SCHEMA
    )


def history_end(sessions_raw: DataFrame) -> str:
    """Last day of the landed history (date of the latest landing batch)."""
    last = sessions_raw.agg(F.max("_load_ts")).first()[0]
    return (last.date() if last else dt.date.today()).isoformat()
