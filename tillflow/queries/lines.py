"""Queries that clean, track and report on invoice lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import ingest, line_reports, profiles
from tillflow.queries.inputs import categories, load_feed, load
from tillflow.session import new_scratch_path
from tillflow.sources.tables import read_table
from tillflow.streaming.features import start_open_positions
from tillflow.streaming.replay import replay


def load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category file into a lookup table, keeping the last entry for each key."""
    entries_df = load(spark, data_dir, "category_entries")
    return ingest.load_categories(
        entries_df, new_scratch_path(spark, "categories")
    ).read()


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quantity, price and date, excluding incomplete or malformed invoice lines."""
    raw_df = load(spark, data_dir, "invoice_lines")
    return ingest.write_clean_lines(
        raw_df, new_scratch_path(spark, "clean")
    ).result.read()


def item_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running purchased and cancelled quantities per customer and product."""
    return line_reports.compute_item_positions(load(spark, data_dir, "invoice_lines"))


def open_positions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's open positions after streaming all invoice lines."""
    output = new_scratch_path(spark, "positions")
    replay(
        partial(start_open_positions, output=output),
        load_feed(spark, data_dir, "invoice_lines"),
    )
    positions_df = read_table(spark, f"{output}/open/positions")
    return positions_df.selectExpr("first_line_id", "* EXCEPT (first_line_id)")


def running_true_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running spend statistics per customer, net of cancellations."""
    return line_reports.compute_running_spend(load(spark, data_dir, "invoice_lines"))


def line_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of lines emitted as feature rows and of excluded lines by reason."""
    raw_df = load(spark, data_dir, "invoice_lines")
    return line_reports.summarize_line_outcomes(raw_df, categories(spark, data_dir))


def uncategorized_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that need a valid category entry before a strict training run."""
    raw_df = load(spark, data_dir, "invoice_lines")
    return line_reports.find_uncategorized_descriptions(
        raw_df, categories(spark, data_dir)
    )


def category_lookup_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live descriptions whose serving and training categories differ, with their volumes."""
    live_df = load(spark, data_dir, "live_lines")
    return line_reports.find_lookup_mismatches(live_df, categories(spark, data_dir))


def product_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchased and cancelled quantities and final position statuses per product."""
    return line_reports.summarize_product_cancellations(
        load(spark, data_dir, "invoice_lines")
    )


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active customers and the feature job's state growth."""
    return profiles.estimate_active_customers(load(spark, data_dir, "invoice_lines"))


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products that account for at least 0.5% of all lines."""
    raw_df = load(spark, data_dir, "invoice_lines")
    return profiles.heavy_keys(raw_df, ["customer_id", "stock_code"])
