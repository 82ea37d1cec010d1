"""Nearest-centroid segmentation and a registry of named models."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.expressions import quote_column_names, with_sql_columns
from tillflow.schemas import MODEL_INPUTS
from tillflow.sources.keyed import KeyedTable

MAX_CENTROIDS = 256

_CENTROID_SCHEMA = pa.schema(
    [("segment", pa.int32()), *[(n, pa.float64()) for n in MODEL_INPUTS]]
)


class UnknownModelError(LookupError):
    """Raised when the requested model name is not in the registry."""


class Centroid(NamedTuple):
    """A segment id and its centroid coordinates for the six model features."""

    segment: int
    point: tuple[float, ...]


class SegmentModel:
    """Assigns each row to the segment of the nearest centroid, by unscaled Euclidean distance.

    Ties go to the lowest segment id. A row with no finite distance gets segment 0. Centroids are
    inlined as query plan literals, so a model exceeding ``max_centres`` is rejected, not truncated.
    """

    def __init__(self, centroids: Iterable[Centroid], max_centres: int = MAX_CENTROIDS):
        self.centres = tuple(sorted(centroids))
        if not 0 < len(self.centres) <= max_centres:
            raise ValueError(f"a model needs between 1 and {max_centres} centres")

    @classmethod
    def named(
        cls, models: DataFrame, name: str, max_centres: int = MAX_CENTROIDS
    ) -> SegmentModel:
        """Load a model from a table of ``model_name``, ``segment`` and the six feature columns."""
        centroids = models.filter(F.col("model_name") == name).select(
            "segment", *MODEL_INPUTS
        )
        rows = centroids.take(max_centres + 1)
        if not rows:
            raise UnknownModelError(f"there is no model named {name!r}")
        return cls(
            (Centroid(segment, tuple(point)) for segment, *point in rows), max_centres
        )

    def save(self, registry: KeyedTable, name: str, label: str | None = None) -> None:
        """Upsert the model into a ``model_registry``, replacing any model with the same name."""
        updates = self.to_frame(registry.spark).withColumn("model_name", F.lit(name))
        is_stale = ~F.col("segment").isin(
            [centroid.segment for centroid in self.centres]
        )
        if registry.exists():
            updates = updates.unionByName(
                registry.read().filter((F.col("model_name") == name) & is_stale)
            )
        registry.upsert(updates.coalesce(1), label, delete=is_stale)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per centroid."""
        columns = zip(
            *[(segment, *point) for segment, point in self.centres], strict=True
        )
        return spark.createDataFrame(
            pa.table(list(map(list, columns)), schema=_CENTROID_SCHEMA)
        )

    def assign(
        self,
        df: DataFrame,
        segment_column: str = "segment",
        distance: str | None = None,
    ) -> DataFrame:
        """Add each row's segment and, if ``distance`` names a column, its squared distance."""
        distances_sql = ", ".join(
            _squared_distance_sql(centroid.point) for centroid in self.centres
        )
        # The lambda also keeps this projection out of whole-stage code generation, where all terms
        # would compile into one method that is too large for the JIT and runs twenty times slower.
        is_finite_sql = f"forall(array({quote_column_names(MODEL_INPUTS)}), x -> abs(x) < double('inf'))"
        with_distances = with_sql_columns(
            df, {"_squares": f"array({distances_sql})", "_finite": is_finite_sql}
        )

        segments_sql = ", ".join(str(centroid.segment) for centroid in self.centres)
        nearest_sql = f"array({segments_sql})[int(array_position(_squares, array_min(_squares))) - 1]"
        columns = {
            segment_column: f"if(_finite AND array_min(_squares) < double('inf'), {nearest_sql}, 0)"
        }
        if distance is not None:
            columns[distance] = "array_min(_squares)"
        return with_sql_columns(with_distances, columns).drop("_squares", "_finite")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the assigned segment as a ``prediction`` column of type double."""
        return with_sql_columns(
            self.assign(df, "prediction"), {"prediction": "double(prediction)"}
        )


def model_registry(spark: SparkSession, path: str) -> KeyedTable:
    """Return the model registry table at ``path``, keyed by model name and segment."""
    return KeyedTable(spark, path, ["model_name", "segment"])


def _squared_distance_sql(point: tuple[float, ...]) -> str:
    pairs = zip(MODEL_INPUTS, point, strict=True)
    return " + ".join(
        f"pow({name} - double('{float(value)!r}'), 2D)" for name, value in pairs
    )
