"""Result and quarantine tables written by every job that validates its input."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import run_concurrently
from tillflow.sources.files import Folder
from tillflow.sources.tables import Table, generate_unique_name

# Called with a batch and its label. Must be idempotent: a repeated label is a no-op.
BatchWriter = Callable[[DataFrame, str], object]


class JobOutputs:
    """A job's result table ``<output_dir>/<name>`` and quarantine table ``<output_dir>/quarantine``."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        self.spark, self._folder = spark, output_dir
        self.result = Table(spark, f"{output_dir}/{name}")
        self.quarantine = Table(spark, f"{output_dir}/quarantine")

    def replace(self, result_df: DataFrame, rejected_df: DataFrame) -> JobOutputs:
        """Overwrite both tables so that reruns are idempotent."""
        run_concurrently(
            self.spark,
            lambda: self.result.replace(result_df),
            lambda: self.quarantine.replace(rejected_df),
        )
        return self

    def split(
        self,
        df: DataFrame,
        rejection_col: str,
        id_cols: Sequence[str],
        check_rejected: Callable[[DataFrame], None] | None = None,
    ) -> JobOutputs:
        """Split ``df`` into valid and rejected rows and overwrite both tables in a single pass.

        Rows with a non-null ``rejection_col`` struct are quarantined with their ``id_cols`` and the
        struct's fields. ``check_rejected`` receives those rows and may raise to leave both tables
        unchanged.
        """
        result_df = df.drop(rejection_col)
        rejected_df = df.select(*id_cols, f"{rejection_col}.*")
        is_rejected = F.col(rejection_col).isNotNull()
        flattened_fields = {
            name: F.when(is_rejected, df[rejection_col][name]).otherwise(
                df[name] if name in df.columns else None
            )
            for name in df.schema[rejection_col].dataType.names
        }
        staging_name = f"draft-{generate_unique_name()}"
        staging_path = f"{self._folder}/{staging_name}"
        flagged_df = df.withColumns({**flattened_fields, rejection_col: is_rejected})
        flagged_df.write.parquet(staging_path, partitionBy=rejection_col)
        valid_path, rejected_path = (
            Folder(self.spark, f"{staging_path}/{rejection_col}={partition_value}")
            .create()
            .address()
            for partition_value in ("false", "true")
        )
        if check_rejected is not None:
            check_rejected(
                self.spark.read.schema(rejected_df.schema).parquet(rejected_path)
            )
        self.quarantine.adopt(rejected_path, rejected_df.schema)
        self.result.adopt(valid_path, result_df.schema)
        Folder(self.spark, self._folder).remove(staging_name)
        return self

    def append(
        self, result_df: DataFrame, rejected_df: DataFrame, batch_label: str
    ) -> None:
        """Append to both tables, at most once per ``batch_label``."""
        run_concurrently(
            self.spark,
            lambda: self.result.append(result_df, batch_label),
            lambda: self.quarantine.append(rejected_df, batch_label),
        )
