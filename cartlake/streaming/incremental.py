"""Incremental maintenance of silver from delivered files, exactly once per file.

Below one root lie the latest landed records and the silver tables that follow
from them: a base built from the landed history, and for every load the records
it brought and the silver rows of the sessions these touch (see
``sources.tables``). A load thus writes what was delivered, however large the
tables are, and leaves every table up to date: readers take each session's row
of the newest load. ``compact`` folds everything into a new base.

Each load records the names of its files, invalid ones too, in the same commit as
its rows. A stop at any point leaves the last commit intact, and a restart takes
up the files not yet recorded.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.preselect import certain_others, possible_matches
from cartlake.plans import silver
from cartlake.plans.bronze import parsed_once
from cartlake.sources import inbox
from cartlake.sources.tables import committed_runs, publish_together, read_accumulated, superseded_runs
from cartlake.streaming import state

SESSIONS = "session_records"
EFFECTS = "effect_records"
ALL_PARTS = (SESSIONS, EFFECTS)
APPLIED_FILES = "applied_files"
LOAD = "_load"
# Deliveries that wait together are applied in at most this many loads, so a backlog costs what it holds.
MOST_LOADS = 4
_MERGE = {SESSIONS: state.merged_sessions, EFFECTS: state.merged_effects}


def _with_silver(records: dict[str, DataFrame], load: int, held: dict[str, DataFrame]) -> dict[str, DataFrame | Callable]:
    """A load's records and, derived from these as written, the silver rows of all sessions they touch.

    ``held`` has the records of earlier loads, empty for a base.
    """

    def latest(part: str, written: dict[str, DataFrame]) -> DataFrame:
        if part not in held:
            return written[part]
        touched = reduce(DataFrame.unionByName, [written[name].select("session_key") for name in records]).distinct()
        earlier = possible_matches(held[part], touched, "session_key").join(touched, "session_key", "left_semi")
        return _MERGE[part](earlier.unionByName(written[part]))

    def sessions(written: dict[str, DataFrame]) -> DataFrame:
        return silver.type_sessions(latest(SESSIONS, written)).withColumn(LOAD, F.lit(load))

    def summary(written: dict[str, DataFrame]) -> DataFrame:
        return silver.summarize_kept_effects(latest(EFFECTS, written)).withColumn(LOAD, F.lit(load))

    def joined(written: dict[str, DataFrame]) -> DataFrame:
        return silver.sessions_with_discounts(written["customer_sessions"], written["effects_summary"]).withColumn(LOAD, F.lit(load))

    tables: dict[str, DataFrame | Callable] = dict(records)
    if SESSIONS in records:
        tables["customer_sessions"] = sessions
    if EFFECTS in records:
        tables["effects_summary"] = summary
    if len(records) == len(ALL_PARTS):
        tables["sessions_with_discounts"] = joined
    return tables


def ensure_base(spark: SparkSession, root: str, sessions_raw: DataFrame, effects_raw: DataFrame,
                parts: tuple[str, ...] = ALL_PARTS) -> None:
    """Commit the latest records of the landed history, and silver over them, if nothing is committed yet."""
    if read_accumulated(spark, root):
        return
    history = {SESSIONS: state.session_state(sessions_raw), EFFECTS: state.effect_state(effects_raw)}
    no_files = spark.createDataFrame([], "file_name string")
    publish_together({**_with_silver({part: history[part] for part in parts}, 0, {}), APPLIED_FILES: no_files}, root)


def apply_pending(spark: SparkSession, root: str, files: DataFrame) -> bool:
    """Add the valid rows of all files not yet recorded; False if there were none.

    Only the parts kept below ``root`` are maintained; files of another kind
    are still recorded as applied.
    """
    held = read_accumulated(spark, root)
    pending = files.join(held[APPLIED_FILES], "file_name", "left_anti")
    if pending.isEmpty():
        return False
    with parsed_once(pending) as parsed:
        added = {}
        if SESSIONS in held:
            added[SESSIONS] = state.session_state(inbox.land_records(parsed, "customer_sessions"))
        if EFFECTS in held:
            added[EFFECTS] = state.effect_state(inbox.land_records(parsed, "effects"))
        names = parsed.select("file_name").distinct()
        load = len(committed_runs(spark, root))
        publish_together({**_with_silver(added, load, held), APPLIED_FILES: names}, root, extends=True)
    return True


def latest_records(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The latest records over all loads, and the names of the files applied."""
    held = read_accumulated(spark, root)
    records = {part: _MERGE[part](held[part]) for part in ALL_PARTS if part in held}
    return {**records, APPLIED_FILES: held[APPLIED_FILES].distinct()}


def current(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The keyed silver tables as the newest load left them: each session's row of the last load that wrote it.

    Most sessions have a row in the base alone. These are passed on as they are, so
    that only those with rows of later loads are compared.
    """
    base = len(superseded_runs(spark, root))
    out = {}
    for name, df in read_accumulated(spark, root).items():
        if name in silver.PUBLIC_COLUMNS:
            values = [column for column in df.columns if column not in ("session_key", LOAD)]
            rewritten = df.where(F.col(LOAD) > base).select("session_key")
            newest = possible_matches(df, rewritten, "session_key").groupBy("session_key").agg(
                F.max(F.struct(LOAD, *values)).alias("newest"))
            untouched = certain_others(df, rewritten, "session_key")
            out[name] = untouched.select("session_key", *values).unionByName(
                newest.select("session_key", *[f"newest.{column}" for column in values]))
    return out


def compact(spark: SparkSession, root: str) -> None:
    """Replace base and loads by one new base, so that readers have less to merge."""
    records = latest_records(spark, root)
    files = records.pop(APPLIED_FILES)
    load = len(committed_runs(spark, root))
    publish_together({**_with_silver(records, load, {}), APPLIED_FILES: files}, root)


def maintain(spark: SparkSession, root: str, sessions_raw: DataFrame, effects_raw: DataFrame,
             files: DataFrame, parts: tuple[str, ...] = ALL_PARTS) -> dict[str, DataFrame]:
    """Bring the tables below ``root`` up to date with ``files``, in delivery order; returns silver.

    A few waiting deliveries are applied one after the other. Of many, neighbours share a
    load: within it a later delivery's record outranks an earlier one's, as across loads.
    """
    ensure_base(spark, root, sessions_raw, effects_raw, parts)
    for part in inbox.in_delivery_order(files, MOST_LOADS):
        apply_pending(spark, root, part)
    return current(spark, root)
