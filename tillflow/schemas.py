"""Record schemas and feature names shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def record(**fields: DataType) -> StructType:
    """Build a schema from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_field_types(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given field types, appending any new fields."""
    return record(**{field.name: field.dataType for field in schema} | fields)


CATEGORIES = range(5)
SEGMENT_COUNT = 11

CATEGORY_FEATURES = tuple(f"categ_{category}" for category in CATEGORIES)
AMOUNT_FEATURES = (
    "min_amount",
    "max_amount",
    "mean_amount",
    "sum_amount",
    *CATEGORY_FEATURES,
)
FEATURES = ("line_count", *AMOUNT_FEATURES, "quantity_canceled")
STORED_FEATURES = (*FEATURES, "churn")
MODEL_INPUTS = ("mean_amount", *CATEGORY_FEATURES)

# Maps internal column names to the names used in CSV headers and JSON messages.
EXTERNAL_NAMES = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
    "current_ts": "currentTs",
}

RAW_LINE_BODY = record(
    invoice_no=STRING,
    stock_code=STRING,
    description=STRING,
    quantity=STRING,
    invoice_date=STRING,
    unit_price=STRING,
    customer_id=STRING,
    country=STRING,
)
RAW_LINES = StructType(
    [*record(line_id=LONG, shard=INT, arrived_at=TIMESTAMP), *RAW_LINE_BODY]
)
INGESTED_LINES = StructType(
    [*record(file_path=STRING, record_no=LONG, modified_at=TIMESTAMP), *RAW_LINE_BODY]
)

LIVE_LINE_BODY = record(
    invoice_no=LONG,
    invoice_date=LONG,
    quantity=LONG,
    unit_price=LONG,
    description=STRING,
    customer_id=STRING,
    country=STRING,
    current_ts=LONG,
)
LIVE_LINES = StructType([*record(event_id=LONG, shard=INT), *LIVE_LINE_BODY])

AMOUNT_RECORD = record(
    customer_id=STRING,
    line_count=LONG,
    invoice_date=TIMESTAMP,
    **dict.fromkeys(AMOUNT_FEATURES, DOUBLE),
)
FEATURE_RECORD = StructType([*AMOUNT_RECORD, *record(quantity_canceled=INT, churn=INT)])
FEATURE_PUSHES = StructType(
    [*record(push_id=LONG, shard=INT, pushed_at=TIMESTAMP), *FEATURE_RECORD]
)

PREDICTION_RECORD = with_field_types(
    LIVE_LINE_BODY,
    invoice_date=TIMESTAMP,
    **{name: FEATURE_RECORD[name].dataType for name in STORED_FEATURES},
    prediction=DOUBLE,
    prediction_ts=LONG,
)

SCORING_TIMES = record(
    record_id=LONG,
    topic=STRING,
    shard=INT,
    arrived_at=TIMESTAMP,
    current_ts=LONG,
    prediction_ts=LONG,
)
SCORING_LOG = StructType(
    [
        *SCORING_TIMES,
        *record(event_id=LONG, customer_id=STRING, model_name=STRING, reply=STRING),
    ]
)

TOPIC_RECORDS = record(
    message_id=LONG,
    topic=STRING,
    shard=INT,
    arrived_at=TIMESTAMP,
    record_key=STRING,
    payload=BINARY,
    headers=ArrayType(record(name=STRING, number=LONG)),
)

CATEGORY_ENTRIES = record(entry_no=LONG, description=STRING, category=STRING)
SEGMENT_CENTRES = record(
    model_name=STRING, segment=INT, **dict.fromkeys(MODEL_INPUTS, DOUBLE)
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Validate ``df`` against ``expected_schema`` and return it. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'absent')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df
