"""Shared plumbing of the jobs: session settings, input tables and the silver plans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.config import configure
from cartlake.plans import gold, pipeline, silver
from cartlake.sources import landing


@dataclass
class Warehouse:
    """Lazy plans of every layer over one data folder."""

    spark: SparkSession
    sessions_raw: DataFrame
    effects_raw: DataFrame

    @property
    def sessions(self) -> DataFrame:
        """S: silver sessions, keyed, with the raw profile of the latest record."""
        return silver.customer_sessions(self.sessions_raw)

    @property
    def summary(self) -> DataFrame:
        """E: per-session effects summary, keyed."""
        return silver.effects_summary(self.effects_raw)

    @property
    def swd(self) -> DataFrame:
        """W: sessions with discounts, keyed."""
        return silver.sessions_with_discounts(self.sessions, self.summary)

    @property
    def fact(self) -> DataFrame:
        """F: the Q1 2025 order fact."""
        return gold.fact_orders(self.swd)


@dataclass
class PublishedSilver:
    """The silver tables of one committed run, keyed, and the gold fact over them.

    Reports take these in place of the plans over landed rows. Published tables
    hold no customer profiles, so reports on customers need a ``Warehouse``.
    """

    sessions: DataFrame
    summary: DataFrame
    swd: DataFrame

    @property
    def fact(self) -> DataFrame:
        """F: the Q1 2025 order fact; its period reads only the months it covers."""
        return gold.fact_orders(self.swd)


def open_published(spark: SparkSession, silver_root: str, run_id: str | None = None) -> PublishedSilver:
    """The newest (or given) run that ``pipeline.load_silver`` committed below ``silver_root``."""
    configure(spark)
    tables = pipeline.read_silver(spark, silver_root, run_id)
    return PublishedSilver(*(silver.with_session_key(tables[name]) for name in silver.PUBLIC_COLUMNS))


def open_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    configure(spark)
    return Warehouse(
        spark,
        landing.session_landing(spark, data_dir),
        landing.effect_landing(spark, data_dir),
    )
