"""Queries without a plain-SQL statement: graphs, sketches, samples and models."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from cartlake.jobs import reports as report_jobs
from cartlake.jobs.common import open_warehouse
from cartlake.operators.ranking import dense_rank_desc
from cartlake.plans import identity, models, reports
from cartlake.schemas import EFFECT_LANDING_SCHEMA, SESSION_LANDING_SCHEMA


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    # Made-up profiles: a chain p1-p2-p3 via two sessions, a guest, an orphan effect.
    ts = dt.datetime(2025, 4, 1)
    sessions = [
        ("x1", "2025-01-01", None, None, "open", "1", " CP_3 ", None, "1", "web", "f", ts),
        ("x2", "2025-01-01", None, None, "open", "1", "cp_2", None, "1", "web", "f", ts),
        ("x3", "2025-01-01", None, None, "open", "1", None, None, "1", "web", "f", ts),
        ("x4", "2025-01-01", None, None, "open", "1", "cp_9", None, "1", "web", "f", ts),
    ]
    effects = [
        ("e1", "X1", "cp_2", None, "t", None, None, "f", ts),
        ("e2", "x2", "cp_1", None, "t", None, None, "f", ts),
        ("e3", "x3", "cp_7", None, "t", None, None, "f", ts),
        ("e4", "nope", "cp_8", None, "t", None, None, "f", ts),
        ("e5", "x4", "  ", None, "t", None, None, "f", ts),
    ]
    s = spark.createDataFrame(sessions, SESSION_LANDING_SCHEMA)
    e = spark.createDataFrame(effects, EFFECT_LANDING_SCHEMA)
    got = {r.customer_profile_fk: (r.component, r.component_size)
           for r in identity.profile_identity_components(s, e).collect()}
    assert got == {
        "cp_3": ("cp_1", 3), "cp_2": ("cp_1", 3), "cp_1": ("cp_1", 3),
        "cp_7": ("cp_7", 1), "cp_8": ("cp_8", 1), "cp_9": ("cp_9", 1),
    }


def test_components_on_landed_tables_match_union_find(spark, small_dir):
    wh = open_warehouse(spark, small_dir)
    nodes, edges = identity.profile_graph(wh.sessions_raw, wh.effects_raw)
    expected = _union_find([r.node for r in nodes.collect()], [(r.src, r.dst) for r in edges.collect()])
    got = {r.customer_profile_fk: (r.component, r.component_size)
           for r in identity.profile_identity_components(wh.sessions_raw, wh.effects_raw).collect()}
    assert got == expected


def test_dense_rank_is_global(spark):
    values = [(i, float(v) if v is not None else None)
              for i, v in enumerate([5, 3, 5, None, 1, 3, 9, None, 2] * 7)]
    df = spark.createDataFrame(values, "id int, v double")
    ranked = {r.id: r.rank for r in dense_rank_desc(df, "v").collect()}
    distinct = sorted({v for _, v in values if v is not None}, reverse=True)
    for i, v in values:
        assert ranked[i] == (distinct.index(v) + 1 if v is not None else len(distinct) + 1)


@pytest.fixture(scope="module")
def swd(spark, data_root):
    return open_warehouse(spark, os.path.join(data_root, "sf0.01")).swd


def test_approx_distinct_profiles_within_bound(spark, swd):
    got = reports.approx_distinct_profiles_per_store(swd)
    rows = reports.with_profile(swd).withColumn(
        "_key", F.coalesce("store_integration_id", F.when(F.col("channel") == "Online", "ONLINE"))
    ).where(F.col("_key").isNotNull())
    exact = {r._k: r.n for r in rows.groupBy(F.lower(F.rtrim("_key")).alias("_k")).agg(
        F.count_distinct("_profile_key").alias("n")).collect()}
    for r in got.collect():
        truth = exact[r.store_key.rstrip(" ").lower()]
        if truth < 100:
            assert r.approx_profiles == truth
        else:
            assert abs(r.approx_profiles - truth) <= 0.05 * truth


def test_quantiles_within_rank_bound(spark, swd):
    got = reports.approx_net_revenue_quantiles(swd).collect()
    for r in got:
        values = sorted(x[0] for x in swd.where(
            (F.col("state") == "closed") & F.col("net_revenue").isNotNull() & (F.col("channel") == r.channel)
        ).select("net_revenue").collect())
        assert len(values) == r.sessions
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_most = sum(1 for x in values if x <= v)
            assert v in values
            assert abs(at_most - q * len(values)) <= 0.01 * len(values) + 1


def test_sample_size_bounds_and_determinism(spark, swd):
    public_swd = swd.drop("session_key", "customer_profile_fk")
    sample = reports.stratified_sample(public_swd, "channel")
    sizes = {r.channel: r["count"] for r in sample.groupBy("channel").count().collect()}
    totals = {r.channel: r["count"] for r in public_swd.groupBy("channel").count().collect()}
    for channel, n in totals.items():
        k = sizes.get(channel, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1
    again = reports.stratified_sample(public_swd.repartition(3), "channel")
    assert sample.exceptAll(again).count() == 0
    assert sample.select("session_id").distinct().count() == sample.count()


def test_heavy_hitters_cover_one_percent(spark, small_dir):
    got = report_jobs.heavy_hitter_sessions(spark, small_dir).collect()
    wh = open_warehouse(spark, small_dir)
    total = wh.effects_raw.count()
    counts = wh.effects_raw.groupBy(F.lower(F.rtrim("session_fk"))).count().collect()
    big = {r[0] for r in counts if r["count"] >= 0.01 * total}
    assert {r.session_fk.rstrip(" ").lower() for r in got} == big
    for r in got:
        assert abs(r.share - r.effect_rows / total) < 1e-12


def test_propensity_learns_a_planted_signal(spark):
    # Made-up sessions: cancellation is far likelier for large online baskets.
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        online = rng.random() < 0.5
        total = rng.uniform(5, 200)
        p = 0.8 if (online and total > 120) else 0.05
        state = "cancelled" if rng.random() < p else "closed"
        if i % 10 == 0:
            state = "open"
        rows.append((f"q{i}", dt.datetime(2025, 1, 1, i % 24), state, 1, None if online else "ST-1",
                     "Online" if online else "Offline", total, 0.0, None))
    df = spark.createDataFrame(rows, "session_id string, created_at timestamp_ntz, state string, "
                                     "number_of_cart_items int, store_integration_id string, channel string, "
                                     "total_usd double, discount_amount_usd double, customer_profile_fk string")
    df = df.withColumn("total_usd", F.col("total_usd").cast("decimal(18,2)")).withColumn(
        "discount_amount_usd", F.col("discount_amount_usd").cast("decimal(18,2)"))
    train, held = df.where("state != 'open'").randomSplit([0.8, 0.2], seed=1)
    model = models.propensity_pipeline().fit(models.finished_sessions(models.session_features(train)))
    scored = model.transform(models.finished_sessions(models.session_features(held))).select(
        "label", F.col("probability")).collect()
    pairs = [(r.label, float(r.probability[1])) for r in scored]
    pos = [p for y, p in pairs if y == 1.0]
    neg = [p for y, p in pairs if y == 0.0]
    auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert auc > 0.75
    out = models.cancellation_propensity(df).collect()
    assert len(out) == 400 and all(0.0 <= r.p_cancelled <= 1.0 for r in out)


def test_forecast_beats_mean_on_held_out_weeks(spark):
    # Made-up store series: weekly pattern plus trend plus noise.
    rng = random.Random(3)
    start = dt.date(2025, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(112)]

    def truth(i, d):
        return 100 + 0.5 * i + (60 if d.weekday() >= 5 else 0)

    history = [(d, truth(i, d) + rng.gauss(0, 5)) for i, d in enumerate(days)]
    import pandas as pd
    train = pd.DataFrame({"store_key": "S", "day": [d for d, _ in history[:98]],
                          "net": [v for _, v in history[:98]]})
    forecast = models.fit_and_forecast(train, 14)
    actual = [v for _, v in history[98:]]
    mae = sum(abs(a - f) for a, f in zip(actual, forecast["net_forecast"])) / 14
    naive = sum(abs(a - train["net"].mean()) for a in actual) / 14
    assert mae < naive / 2


def test_forecast_job_covers_every_store(spark, small_dir):
    out = report_jobs.daily_store_revenue_forecast(spark, small_dir)
    per_store = {r.store_key: r["count"] for r in out.groupBy("store_key").count().collect()}
    assert per_store and set(per_store.values()) == {14}
    first = out.agg(F.min("forecast_date")).first()[0]
    assert first == dt.date(2025, 4, 27)
