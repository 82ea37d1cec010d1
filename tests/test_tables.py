from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, settings
from tillflow.session import (
    run_concurrently,
    new_scratch_path,
    short_lived_scratch,
    stored,
)
from tillflow.sources.files import Folder
from tillflow.sources.keyed import BUCKET_BYTES_SETTING, KeyedTable
from tillflow.sources.tables import Table, read_table


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, value int", list(rows)).coalesce(1)


def content(df):
    rows = df.collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_replace_supersedes_old_version_without_deleting_it(spark, output, pairs):
    Table(spark, output).replace(pairs(("a", 1)))
    old_df = read_table(spark, output)
    Table(spark, output).replace(pairs(("b", 2)))
    assert content(read_table(spark, output)) == {"b": 2}
    assert content(old_df) == {"a": 1}


def test_failed_or_rejected_write_is_not_committed(spark, output, pairs):
    def reject_write(staged_df):
        raise RuntimeError(f"refusing {staged_df.count()} row")

    table = Table(spark, output).replace(pairs(("a", 1)))
    with pytest.raises(RuntimeError, match="refusing 1 row"):
        table.replace(pairs(("b", 2)), check=reject_write)
    with pytest.raises(Exception, match="lost"):
        table.append(pairs(("c", 3)).filter(F.raise_error("lost").isNull()), "first")
    assert content(read_table(spark, output)) == {"a": 1}
    assert content(table.append(pairs(("c", 3)), "first").read()) == {"a": 1, "c": 3}


def test_rejected_first_write_is_not_read_as_plain_parquet(spark, output, pairs):
    with pytest.raises(ZeroDivisionError):
        Table(spark, output).replace(pairs(("a", 1)), check=lambda staged_df: 1 / 0)
    with pytest.raises(FileNotFoundError):
        read_table(spark, output)


def test_append_is_idempotent_per_label_across_writers(spark, output, pairs):
    for _ in range(2):
        Table(spark, output).append(pairs(("a", 1)), "x").append(pairs(("b", 2)), "y")
    assert content(read_table(spark, output)) == {"a": 1, "b": 2}


def test_upserts_update_delete_and_retain_previous_snapshots(
    spark, any_size, output, pairs
):
    table = KeyedTable(spark, output, ["key"])
    assert table.before("one") is None
    table.upsert(pairs(("a", 1), ("b", 2), (None, 3)), "one")
    table.upsert(
        pairs(("a", 0), (None, 4), ("c", 5)), "two", delete=F.expr("value = 0")
    )
    assert content(read_table(spark, output)) == {"b": 2, None: 4, "c": 5}
    assert content(table.before("two")) == {"a": 1, "b": 2, None: 3}
    assert content(table.before("three", matching=pairs((None, 0))))[None] == 4


def test_key_lookup_and_upsert_touch_only_matching_buckets(spark, output):
    full_df = spark.range(20_000).selectExpr(
        "md5(string(id)) AS key", "int(id) AS value"
    )
    updates_df = full_df.filter("value < 10").withColumn("value", F.lit(-1))
    with settings(spark, {BUCKET_BYTES_SETTING: 10_000}):
        table = KeyedTable(spark, output, ["key"]).upsert(full_df, "load")
        files = set(table.read().inputFiles())
        pruned_df = read_table(spark, output, matching=updates_df)
        assert len(files) >= 100 and len(pruned_df.inputFiles()) <= 10
        assert (
            content(updates_df).keys() <= content(pruned_df).keys()
            and pruned_df.count() < 2000
        )
        table.upsert(updates_df, "step")
    assert len(files - set(table.read().inputFiles())) <= 10
    assert content(table.read()) == content(full_df) | content(updates_df)
    assert content(table.written_by("step")) == content(updates_df)


def test_opening_table_needs_few_existence_checks_after_many_commits(
    spark, output, pairs, monkeypatch
):
    table = Table(spark, output)
    for _ in range(200):
        table.adopt(None, pairs().schema)
    table.append(pairs(("a", 1)), "x").append(pairs(("b", 2)), "y")
    calls, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: calls.append(name) or original_has(folder, name),
    )
    df = read_table(spark, output)
    assert content(df) == {"a": 1, "b": 2} and len(calls) <= 20
    assert "(1 paths)" in df._jdf.queryExecution().executedPlan().toString()


def test_newest_by_takes_precedence_over_write_order(spark, output, pairs):
    table = KeyedTable(spark, output, ["key"], newest_by=["value"])
    table.upsert(pairs(("a", 9))).upsert(pairs(("a", 1)))
    assert content(read_table(spark, output)) == {"a": 9}


def test_cleanup_retains_labels_and_deletes_only_own_expired_buckets(
    spark, output, pairs
):
    initial_df = (
        KeyedTable(spark, output, ["key"])
        .upsert(pairs(("old", 0)), "earlier-run")
        .read()
    )
    table = KeyedTable(spark, output, ["key"])
    files = []
    for step in range(10):
        files.append(
            table.upsert(pairs(("a", step)), f"step-{step}").read().inputFiles()[0]
        )
    KeyedTable(spark, output, ["key"]).upsert(pairs(("a", 0)), "step-0")

    assert content(read_table(spark, output)) == {"old": 0, "a": 9}
    assert content(table.before("step-5")) == {"old": 0, "a": 4}
    assert [Path(file.removeprefix("file:")).exists() for file in files] == [False] + [
        True
    ] * 9
    assert content(initial_df) == {"old": 0}


def test_empty_partitioned_table_preserves_schema(spark, output, pairs):
    df = Table(spark, output).replace(pairs(), partitionBy="key").read()
    assert df.dtypes == pairs().dtypes and df.isEmpty()


def test_read_table_supports_plain_parquet(spark, output, pairs):
    pairs(("a", 1)).write.parquet(output)
    assert content(read_table(spark, output)) == {"a": 1}


def test_rejects_keyed_table_streaming_and_invalid_labels(spark, output, pairs):
    with pytest.raises(ValueError, match="no stream"):
        KeyedTable(spark, f"{output}/keyed", ["key"]).upsert(pairs()).read_stream()
    with pytest.raises(ValueError, match="label"):
        Table(spark, output).append(pairs(), "../elsewhere")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and second.startswith(root)


def test_scratch_cleanup_deletes_only_files_written_in_scope(spark):
    outer_df = stored(spark.range(3), "earlier")
    with short_lived_scratch(spark):
        [scoped_df] = run_concurrently(spark, lambda: stored(outer_df, "passing"))
        file = Path(scoped_df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists() and outer_df.count() == 3
