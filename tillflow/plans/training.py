"""Training feature pipeline: builds a running feature history per customer from raw invoice lines.

Each line first updates its position (the running quantities per customer and item). If the position
is then open and its description has a category, the line becomes an *entry*, whose amount is the
position's first unit price times its cumulative purchased quantity. As a result, ``sum_amount`` is
not revenue, and a full cancellation does not retract earlier entries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.amounts import line_amount, placeholder_label
from tillflow.operators import cleaning
from tillflow.operators.categories import with_training_category
from tillflow.operators.features import (
    CUSTOMER_KEYS,
    CUSTOMER_PRODUCT_KEYS,
    CustomerState,
    extract_customer_state,
    aggregate_customer_totals,
    is_state_row,
    add_running_totals,
    aggregate_customer_state,
    with_features,
)
from tillflow.operators.positions import (
    ITEM_KEYS,
    extract_position_state,
    aggregate_position_state,
    reconstruct_running_positions,
    add_running_positions,
    upsert_positions,
)
from tillflow.operators.skew import (
    SLICE_COLUMN,
    PartitionLayout,
    plan_layout,
    repartition_small_input,
)
from tillflow.plans.outputs import BatchWriter, JobOutputs
from tillflow.schemas import FEATURES, RAW_LINE_BODY, RAW_LINES, require_schema
from tillflow.session import cached, run_concurrently, stored
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.tables import Table

LINE_ORDER = ("line_id",)

_ARRIVED_LINES = StructType([RAW_LINES["arrived_at"], *RAW_LINE_BODY])
_FROM_FIRST_LINE = ("description", "unit_price", "invoice_date")
_IS_FEATURE_ENTRY = "is_open AND category IS NOT NULL"


def typed_lines(
    raw_df: DataFrame, order: Sequence[str], layout: PartitionLayout | None = None
) -> DataFrame:
    """Drop incomplete lines and parse the rest. Unparsable lines are flagged with a ``reason``.

    If ``layout`` is given, parsing runs after its shuffle. This uses all cores even when the input
    comes from only a few splits, as it does when reading a single period of a table.
    """
    complete_df = cleaning.drop_missing(raw_df.select(*order, *_ARRIVED_LINES.names))
    if layout is not None:
        return cleaning.parse_lines(layout.distribute(layout.with_slices(complete_df)))
    return cleaning.parse_lines(
        complete_df if raw_df.isStreaming else repartition_small_input(complete_df)
    )


def compute_line_positions(
    raw_df: DataFrame, layout: PartitionLayout, first_line_cols: Sequence[str]
) -> DataFrame:
    """Parse raw lines and add the running position after each line."""
    return add_running_positions(
        typed_lines(raw_df, layout.order), layout, first_line_cols
    )


def build_training_ledger(
    raw_df: DataFrame, mapping: DataFrame, layout: PartitionLayout
) -> DataFrame:
    """Join line positions to categories, flagging unmatched open positions as ``uncategorized``."""
    return _build_ledger(
        typed_lines(raw_df, layout.order), mapping, layout, like=raw_df
    )


def select_ledger_entries(
    ledger: DataFrame, order: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Select the ledger lines that contribute to the features."""
    return _select_entries(ledger.filter(_IS_FEATURE_ENTRY), order)


def build_feature_rows(
    totals: DataFrame, order: Sequence[str], *carried: str
) -> DataFrame:
    """Build feature records from customer totals. ``churn`` is a placeholder, not a real label."""
    return with_features(totals).select(
        *order,
        "customer_id",
        "invoice_date",
        "feature_ts",
        *FEATURES,
        placeholder_label(*order).alias("churn"),
        *carried,
    )


def build_latest_feature_rows(entries: DataFrame, id_col: str) -> DataFrame:
    """Build each customer's latest feature record without computing the earlier ones."""
    features = build_feature_rows(aggregate_customer_totals(entries, id_col), [id_col])
    return features.selectExpr("customer_id", "* EXCEPT (customer_id)")


def training_history(raw_df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build one feature record per entry, accumulating totals in arrival order."""

    def build_history(lines: DataFrame, layout: PartitionLayout) -> DataFrame:
        entries = select_ledger_entries(build_training_ledger(lines, mapping, layout))
        return build_feature_rows(add_running_totals(entries, layout), LINE_ORDER)

    return plan_layout(raw_df, CUSTOMER_KEYS, LINE_ORDER).apart(raw_df, build_history)


def compute_current_training_features(
    raw_df: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compute each customer's latest training features without building the full history."""
    ledger = build_training_ledger(
        raw_df, mapping, plan_layout(raw_df, CUSTOMER_KEYS, LINE_ORDER)
    )
    return build_latest_feature_rows(select_ledger_entries(ledger), "line_id")


def publish_current_features(raw_df: DataFrame, mapping: DataFrame, path: str) -> Table:
    """Upsert every customer's current features into the online table at ``path``."""
    features = compute_current_training_features(
        require_schema(raw_df, RAW_LINES), mapping
    )
    return KeyedTable(raw_df.sparkSession, path, CUSTOMER_KEYS).upsert(features)


def backfill_training_features(
    raw_df: DataFrame,
    mapping: DataFrame,
    output: str,
    strict: bool = False,
    order: Sequence[str] = LINE_ORDER,
) -> JobOutputs:
    """Overwrite ``<output>/history``. Quarantine rejected lines, or fail on them if ``strict``."""

    def build_history(lines: DataFrame, layout: PartitionLayout) -> DataFrame:
        entries = _select_entries_and_rejects(
            build_training_ledger(lines, mapping, layout), order
        )
        return build_feature_rows(
            add_running_totals(entries, layout), order, "rejection"
        )

    results = plan_layout(
        require_schema(raw_df, _ARRIVED_LINES), CUSTOMER_KEYS, order
    ).apart(raw_df, build_history)
    outputs = JobOutputs(raw_df.sparkSession, output, "history")
    return outputs.split(
        results, "rejection", order, cleaning.fail_on_any if strict else None
    )


class TrainingFlow:
    """Incremental training pipeline. Each batch resumes from saved state, which never expires.

    Customer totals and the few products with cancellations are stored in keyed tables under
    ``<output>/state``. Batch runs also store their positions there. A stream can bootstrap from
    those positions, but keeps its own in Spark's state store. Rejected lines are written to
    ``<output>/quarantine``, or fail the batch if ``strict`` is set. The ``carried`` columns are
    passed through from each line to its feature record.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        strict: bool = False,
        order: Sequence[str] = LINE_ORDER,
        carried: Sequence[str] = (),
    ):
        self._spark = spark
        self._strict = strict
        self._order = order
        self._carried = carried
        self._quarantine = Table(spark, f"{output}/quarantine")
        self._items = KeyedTable(spark, f"{output}/state/items", ITEM_KEYS)
        self._cancellations = KeyedTable(
            spark, f"{output}/state/cancellations", CUSTOMER_PRODUCT_KEYS
        )
        self._totals = KeyedTable(spark, f"{output}/state/totals", CUSTOMER_KEYS)

    def advance(
        self,
        raw_df: DataFrame,
        mapping: DataFrame,
        label: str,
        writer: BatchWriter | None = None,
    ) -> None:
        """Process the next batch of stored lines and pass their feature records to ``writer``.

        Without ``writer``, the state is updated without building intermediate feature records.
        Retrying a batch with the same label completes any unfinished writes.
        """
        layout = plan_layout(
            require_schema(raw_df, _ARRIVED_LINES), CUSTOMER_KEYS, self._order
        )
        lines = self._typed(raw_df, layout)
        items = self._items.before(label, matching=raw_df)
        ledger = stored(
            _build_ledger(lines, mapping, layout, raw_df, items).drop(SLICE_COLUMN),
            "ledger",
        )
        items = upsert_positions(items, extract_position_state(ledger, layout))
        save_items = partial(self._items.refill, items, raw_df, label)
        prev_state = self._saved(label, ledger)
        if writer is not None:
            self._count(
                ledger, lambda df, _: df, prev_state, layout, label, writer, save_items
            )
        else:
            new_state = aggregate_customer_state(
                select_ledger_entries(ledger, self._order), self._order, prev_state
            )
            self._save(
                new_state,
                cleaning.to_quarantine_records(ledger, self._order),
                label,
                save_items,
            )

    def with_positions(self, raw_df: DataFrame) -> DataFrame:
        """Union the parsed line stream with cumulative item totals as of each micro-batch's end."""
        lines = self._typed(raw_df)
        totals = aggregate_position_state(lines, _FROM_FIRST_LINE, self._order)
        lines = lines.drop("unit_price", "invoice_date")
        return lines.unionByName(totals, allowMissingColumns=True)

    def advance_stream(
        self, batch_df: DataFrame, mapping: DataFrame, label: str, writer: BatchWriter
    ) -> None:
        """Process a micro-batch from ``with_positions``; the streaming version of ``advance``."""
        state_cols = ("first_line", "bought", "canceled")
        lines = batch_df.filter("bought IS NULL").drop(*state_cols)
        end_positions = batch_df.filter("bought IS NOT NULL").select(
            *ITEM_KEYS, *state_cols
        )
        base_positions = (
            self._items.read(matching=end_positions) if self._items.exists() else None
        )
        product_keys = (*CUSTOMER_KEYS, "first_line.description")
        products = end_positions.select(*product_keys)
        if base_positions is not None:
            customers = end_positions.select(*CUSTOMER_KEYS).distinct()
            products = products.union(
                base_positions.select(*product_keys).join(
                    customers, "customer_id", "semi"
                )
            )

        def build_ledger(df: DataFrame, layout: PartitionLayout) -> DataFrame:
            positions = reconstruct_running_positions(
                df, layout, end_positions, base_positions
            )
            return _with_categories(positions, mapping, layout, df)

        layout = plan_layout(lines, CUSTOMER_KEYS, self._order)
        self._count(
            lines, build_ledger, self._saved(label, products), layout, label, writer
        )

    def changed_features(self, label: str) -> DataFrame:
        """Return the updated features of customers with an entry in the given batch."""
        return build_feature_rows(self._totals.written_by(label), self._order)

    def _typed(
        self, raw_df: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        columns = [*self._order, *self._carried]
        lines = typed_lines(require_schema(raw_df, _ARRIVED_LINES), columns, layout)
        return lines.drop("invoice_no", "country")

    def _saved(self, label: str, products: DataFrame) -> CustomerState:
        """Load the pre-batch state for at least the customers and descriptions in ``products``."""
        return CustomerState(
            self._totals.before(label, matching=products),
            self._cancellations.before(label, matching=products),
        )

    def _count(
        self,
        df: DataFrame,
        build_ledger: Callable[[DataFrame, PartitionLayout], DataFrame],
        prev_state: CustomerState,
        layout: PartitionLayout,
        label: str,
        writer: BatchWriter,
        *extra_writes: Callable,
    ) -> None:
        """Write one feature record per entry, keeping exact totals only for the few state rows."""

        def build_history(
            subset_df: DataFrame, subset_layout: PartitionLayout
        ) -> DataFrame:
            ledger = build_ledger(subset_df, subset_layout)
            entries = _select_entries_and_rejects(ledger, self._order, *self._carried)
            totals = add_running_totals(entries, subset_layout, prev_state)
            updates_state = F.col("rejection").isNull() & is_state_row()
            state = F.when(updates_state, F.struct(*totals.drop("rejection").columns))
            totals = totals.withColumn("_state", state)
            return build_feature_rows(
                totals, self._order, *self._carried, "rejection", "_state"
            )

        with cached(layout.apart(df, build_history)) as results:
            rejects = results.filter("rejection IS NOT NULL").select(
                *self._order, "rejection.*"
            )
            new_state = extract_customer_state(
                results.filter("_state IS NOT NULL").select("_state.*"), layout
            )
            features = results.filter("rejection IS NULL").drop("rejection", "_state")
            self._save(
                new_state,
                rejects,
                label,
                partial(writer, features, label),
                *extra_writes,
            )

    def _save(
        self,
        new_state: CustomerState,
        rejects: DataFrame,
        label: str,
        *extra_writes: Callable,
    ) -> None:
        """Run the batch's state upserts, quarantine append and extra writes concurrently."""
        if self._strict:
            cleaning.fail_on_any(rejects)
        run_concurrently(
            self._spark,
            partial(self._cancellations.upsert, new_state.cancellations, label),
            partial(self._totals.upsert, new_state.totals, label),
            partial(self._quarantine.append, rejects, label),
            *extra_writes,
        )


def _build_ledger(
    lines: DataFrame,
    mapping: DataFrame,
    layout: PartitionLayout,
    like: DataFrame,
    initial_positions: DataFrame | None = None,
) -> DataFrame:
    lines = lines.drop("invoice_no", "country")
    positions = add_running_positions(
        lines, layout, _FROM_FIRST_LINE, start=initial_positions
    )
    return _with_categories(positions, mapping, layout, like)


def _with_categories(
    positions: DataFrame, mapping: DataFrame, layout: PartitionLayout, like: DataFrame
) -> DataFrame:
    ledger = with_training_category(positions, mapping, layout.order, like=like)
    return ledger.withColumn(
        "reason", F.expr("if(is_open AND category IS NULL, 'uncategorized', reason)")
    )


def _select_entries_and_rejects(
    ledger: DataFrame, order: Sequence[str], *carried: str
) -> DataFrame:
    """Select entries plus rejects (with null amounts), so one pass also yields quarantine rows."""
    filtered_df = ledger.filter(f"{_IS_FEATURE_ENTRY} OR reason IS NOT NULL")
    return _select_entries(
        filtered_df, order, *carried, cleaning.rejection().alias("rejection")
    )


def _select_entries(
    ledger: DataFrame, order: Sequence[str], *carried: Column | str
) -> DataFrame:
    is_entry = F.expr(_IS_FEATURE_ENTRY)
    return ledger.select(
        *order,
        *{SLICE_COLUMN}.intersection(ledger.columns),
        *CUSTOMER_PRODUCT_KEYS,
        F.when(is_entry, F.col("category")).alias("category"),
        F.when(is_entry, F.col("canceled")).alias("canceled"),
        F.when(is_entry, line_amount("unit_price", "bought")).alias("amount"),
        "invoice_date",
        F.col("arrived_at").alias("feature_ts"),
        *carried,
    )
