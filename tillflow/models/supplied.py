"""Adapters for scoring with externally supplied models."""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType

from tillflow.functions.model_io import decode_one_hot, feature_vector
from tillflow.schemas import CATEGORIES, DOUBLE, MODEL_INPUTS, SEGMENT_COUNT

BatchPredictor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class IndicatorModel:
    """Adapter for a column function that maps six inputs to a one-hot vector of eleven segments."""

    indicators: Callable[[Column], Column]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, decoded from the model's one-hot output."""
        one_hot_df = df.withColumn("prediction", self.indicators(feature_vector()))
        return one_hot_df.withColumn("prediction", decode_one_hot("prediction"))


@dataclass(frozen=True)
class MLlibModel:
    """A fitted MLlib model or pipeline that reads ``features`` and adds ``prediction``."""

    transformer: Transformer

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and drop the model's other output columns."""
        features_df = df.withColumn("features", array_to_vector(feature_vector()))
        return self.transformer.transform(features_df).select(*df.columns, "prediction")


def numpy_model(
    make_predict_fn: Callable[[], BatchPredictor], batch_size: int = 10_000
) -> IndicatorModel:
    """Wrap a predictor from (n, 6) to (n, 11) arrays. ``make_predict_fn`` runs once per worker."""
    return IndicatorModel(
        predict_batch_udf(
            make_predict_fn,
            return_type=ArrayType(DOUBLE),
            batch_size=batch_size,
            input_tensor_shapes=[[len(MODEL_INPUTS)]],
        )
    )


def remote_model(
    url: str,
    headers: Mapping[str, str] | None = None,
    *,
    batch_size: int = 1_000,
    timeout_seconds: float = 30,
    max_attempts: int = 3,
    send: Callable = urllib.request.urlopen,
) -> IndicatorModel:
    """Wrap an HTTP endpoint that takes ``{"instances": ...}`` and returns ``{"predictions": ...}``.

    Rows are sent in batches, and server or network errors are retried. JSON cannot represent
    non-finite numbers, so rows containing them are not sent and default to segment 0. A prediction
    that does not start with eleven JSON numbers fails the job.
    """
    request_headers = {"Content-Type": "application/json", **(headers or {})}

    def request_predictions(instances: list) -> list:
        body = json.dumps({"instances": instances}).encode()
        for attempt in range(1, max_attempts + 1):
            try:
                request = urllib.request.Request(url, body, request_headers)
                with send(request, timeout=timeout_seconds) as response:
                    return json.load(response, parse_constant=str)["predictions"]
            except OSError as error:
                is_client_error = (
                    isinstance(error, urllib.error.HTTPError) and error.code < 500
                )
                if is_client_error or attempt == max_attempts:
                    raise
                time.sleep(0.1 * 2**attempt)
        raise ValueError("a remote model needs at least one attempt")

    def is_valid_prediction(prediction: object) -> bool:
        values = prediction[:SEGMENT_COUNT] if isinstance(prediction, list) else []
        return sum(type(value) in (int, float) for value in values) == SEGMENT_COUNT

    def predict(inputs: np.ndarray) -> np.ndarray:
        finite_mask = np.isfinite(inputs).all(axis=1)
        indicators = np.zeros((len(inputs), SEGMENT_COUNT))
        if finite_mask.any():
            predictions = request_predictions(inputs[finite_mask].tolist())
            if len(predictions) != finite_mask.sum() or not all(
                map(is_valid_prediction, predictions)
            ):
                raise ValueError(
                    f"{url} did not return {SEGMENT_COUNT} numbers for each instance"
                )
            indicators[finite_mask] = [
                prediction[:SEGMENT_COUNT] for prediction in predictions
            ]
        return indicators

    return numpy_model(lambda: predict, batch_size)


def favourite_category_model(high_spend_threshold: float = 50.0) -> IndicatorModel:
    """Build a rule-based baseline model, which also serves as an example of ``numpy_model``.

    Segment 0 has no purchases. Segments 1 to 5 spend most per line in category 0 to 4, and
    segments 6 to 10 do the same with a mean amount of at least ``high_spend_threshold``.
    """

    def predict(inputs: np.ndarray) -> np.ndarray:
        mean, category_means = inputs[:, 0], inputs[:, 1:]
        segments = (
            1
            + category_means.argmax(axis=1)
            + len(CATEGORIES) * (mean >= high_spend_threshold)
        )
        return np.eye(SEGMENT_COUNT)[
            np.where(category_means.max(axis=1) > 0, segments, 0)
        ]

    return numpy_model(lambda: predict)
