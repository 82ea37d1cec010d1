"""Skew-aware lookup joins and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import quote_column_names
from tillflow.operators.running import (
    RunningAggregate,
    get_latest_records,
    add_running_aggregates,
)
from tillflow.operators.skew import estimate_size_bytes, plan_layout


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``table`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    id_cols: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_key``, as an inner, left, semi or anti join.

    A small lookup table is broadcast. Otherwise hot keys are salted with a hash of ``id_cols``,
    and only the lookup rows for those keys are replicated for each salt value. If ``df`` is
    expensive to compute, pass a cheaper, similarly distributed DataFrame as ``like`` to detect
    the hot keys.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    layout = plan_layout(df if like is None else like, [join_key], id_cols)
    if not layout.is_split:
        return df.join(lookup_df, join_key, how)
    num_salts = layout.lanes()
    salted_df = df.withColumn("_lane", F.pmod(F.hash(*id_cols), num_salts))
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_lane"], how).drop("_lane")


def asof_join(
    events_df: DataFrame,
    history_df: DataFrame,
    join_key: str,
    *,
    event_time: Column,
    event_id: str,
    history_time: str,
    history_id: str,
) -> DataFrame:
    """Join each event to the latest history row for its key at or before the event time.

    Ties go to the highest ``history_id``. Unmatched events, including those with a null key, get
    nulls. Both sides are unioned into one timeline, so each event matches at most one history row.
    """
    value_cols_sql = quote_column_names(
        name for name in history_df.columns if name != join_key
    )
    versions_df = history_df.filter(F.col(join_key).isNotNull()).select(
        join_key,
        F.unix_micros(history_time).alias("_time"),
        F.lit(False).alias("_is_event"),
        F.col(history_id).alias("_id"),
        F.expr(f"struct({value_cols_sql}) AS _match"),
    )
    probe_df = events_df.withColumns(
        {
            "_time": F.coalesce(F.unix_micros(event_time), F.lit(-(2**63))),
            "_is_event": F.lit(True),
            "_id": F.col(event_id),
        }
    )
    order_cols = ["_time", "_is_event", "_id"]
    timeline_df = probe_df.unionByName(versions_df, allowMissingColumns=True)
    layout = plan_layout(timeline_df, [join_key], order_cols)
    if layout.is_split:
        # Deduplicate history rows: duplicates share a sort key and cannot be split across slices.
        versions_df = get_latest_records(versions_df, [join_key, "_time"], ["_id"])
        timeline_df = probe_df.unionByName(versions_df, allowMissingColumns=True)
    matched_df = add_running_aggregates(
        timeline_df, {"_match": RunningAggregate("last", "_match")}, layout
    )
    return matched_df.filter("_is_event").select(*events_df.columns, "_match.*")
