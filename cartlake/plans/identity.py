"""Identity groups: customer profiles linked through shared sessions.

A profile is a ``customer_profile_fk`` trimmed and lower-cased. Every profile on
a landed session or effect record is a node; an effect record carrying a
profile links it to the profile of its session (the session's latest record).
Each profile is labelled with the smallest profile reachable from it.

Components come from alternating large-star and small-star steps over the
edge list until every component is a star around its least profile. Every
step's result is written as a table below the session's checkpoint folder and
read back, so the lineage stays one step deep, a lost executor recomputes at
most one step, and size estimates restart from the files instead of
compounding across rounds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.config import new_work_dir
from cartlake.functions.text import match_key
from cartlake.operators.latest import SESSION_TIE_ORDER


def profile_of(c: str) -> F.Column:
    """Normalised profile: trimmed and lower-cased; blank or NULL is none."""
    p = F.lower(F.trim(F.col(c)))
    return F.when(p != F.lit(""), p)


def profile_graph(sessions_raw: DataFrame, effects_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes ``node``, undirected edges ``src, dst`` in both directions)."""
    ordered = F.struct(*[F.col(c) for c in SESSION_TIE_ORDER], F.col("customer_profile_fk"))
    session_profile = sessions_raw.groupBy(match_key("session_id").alias("k")).agg(
        F.max(ordered)["customer_profile_fk"].alias("_p")
    ).select("k", profile_of("_p").alias("session_profile")).where(F.col("session_profile").isNotNull())
    effect_pairs = effects_raw.select(
        match_key("session_fk").alias("k"), profile_of("customer_profile_fk").alias("effect_profile")
    ).where(F.col("effect_profile").isNotNull()).distinct()
    links = effect_pairs.join(session_profile, "k").where(
        F.col("effect_profile") != F.col("session_profile")
    )
    edges = links.select(F.col("effect_profile").alias("src"), F.col("session_profile").alias("dst"))
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    nodes = sessions_raw.select(profile_of("customer_profile_fk").alias("node")).unionByName(
        effects_raw.select(profile_of("customer_profile_fk").alias("node"))
    ).where(F.col("node").isNotNull()).distinct()
    return nodes, edges


def _undirected(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct undirected edges ``a < b`` from pairs, self-loops dropped."""
    return pairs.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).where(
        F.col("a") != F.col("b")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the least node of its neighbourhood."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("_mv")).select(
        "u", F.least("u", "_mv").alias("m")
    )
    return _undirected(both.where(F.col("v") > F.col("u")).join(least, "u"), "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    linked = edges.join(least, "b").select(F.col("a").alias("x"), "m").unionByName(
        least.select(F.col("b").alias("x"), "m")
    )
    return _undirected(linked, "x", "m")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """True when every edge joins a root (never the larger end) to a node with one edge."""
    centre_is_leaf = edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
    shared_leaf = edges.groupBy("b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return centre_is_leaf.limit(1).count() == 0 and shared_leaf.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the least node reachable from each node (itself included).

    Large-star and small-star steps alternate over the undirected edge list
    until every component is a star around its least node (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014); the number of rounds
    grows with the square of the logarithm of the node count at worst. Nodes
    without edges are their own component.
    """
    spark = nodes.sparkSession
    work = new_work_dir(spark, "components")
    steps = iter(range(1_000_000_000))

    def written(df: DataFrame) -> DataFrame:
        path = os.path.join(work, f"step-{next(steps):06d}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    current = written(_undirected(edges, "src", "dst"))
    while not _is_forest_of_stars(current):
        current = written(_small_star(written(_large_star(current))))
    leaves = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    others = nodes.join(leaves.select("node"), "node", "left_anti").select(
        "node", F.col("node").alias("component")
    )
    return leaves.unionByName(others)


def profile_identity_components(sessions_raw: DataFrame, effects_raw: DataFrame) -> DataFrame:
    """One row per profile: its component (least reachable profile) and the component's size."""
    nodes, edges = profile_graph(sessions_raw, effects_raw)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("customer_profile_fk"), "component", "component_size"
    )
