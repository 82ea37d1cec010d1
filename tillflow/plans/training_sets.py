"""Point-in-time views of the feature history, for offline training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import quote_column_names
from tillflow.functions.times import utc_date
from tillflow.operators.joins import asof_join
from tillflow.operators.scoring import fill_null_features
from tillflow.schemas import FEATURES
from tillflow.session import cached, stored
from tillflow.sources.tables import Table


def write_month_end_snapshots(history: DataFrame, path: str) -> Table:
    """Write month-end snapshots of each customer's features, partitioned by month.

    Snapshots run from the customer's first month through the last month in the history. Inactive
    months are forward-filled.
    """
    month = F.trunc(utc_date("feature_ts"), "month").alias("active_month")
    latest_expr = f"max_by(struct(line_id, {quote_column_names(FEATURES)}), struct(feature_ts, line_id))"
    monthly_df = history.groupBy("customer_id", month).agg(
        F.expr("count(*) AS new_rows"), F.expr(f"{latest_expr} AS closing")
    )
    with cached(monthly_df) as active_months:
        last_month = active_months.agg(F.max("active_month")).scalar()
        next_active = (
            "lead(active_month) OVER (PARTITION BY customer_id ORDER BY active_month)"
        )
        spans = active_months.withColumn(
            "quiet_until", F.expr(f"add_months({next_active}, -1)")
        )
        spans = spans.withColumn("quiet_until", F.coalesce("quiet_until", last_month))
        filled_df = spans.withColumn(
            "month_start",
            F.expr("explode(sequence(active_month, quiet_until, INTERVAL 1 MONTH))"),
        )
        snapshots = filled_df.selectExpr(
            "customer_id",
            "month_start",
            "closing.line_id",
            "if(month_start = active_month, new_rows, 0) AS new_rows",
            *[f"closing.{name}" for name in FEATURES],
        )
        return Table(history.sparkSession, path).replace(
            snapshots, partitionBy="month_start"
        )


def write_churn_training_set(labels: DataFrame, history: DataFrame, path: str) -> Table:
    """Write each valid churn label joined to the customer's features as of ``labelled_at``."""
    churn_labels = labels.select("label_id", "customer_id", "labelled_at", "churn")
    joined_df = asof_join(
        churn_labels.filter("churn IN (0, 1)").distinct(),
        stored(
            history.select("customer_id", "line_id", "feature_ts", *FEATURES), "history"
        ),
        "customer_id",
        event_time=F.col("labelled_at"),
        event_id="label_id",
        history_time="feature_ts",
        history_id="line_id",
    )
    return Table(labels.sparkSession, path).replace(fill_null_features(joined_df))
