import json
from pathlib import Path

import pytest

from tests.samples import live_line, push, make_scoring_record
from tests.support import make_df
from tillflow import cli
from tillflow.schemas import FEATURE_PUSHES, LIVE_LINES, SCORING_LOG, SchemaError
from tillflow.sources.tables import read_table


@pytest.fixture
def run(spark, output):
    return lambda command: cli.main(command.replace("@", f"{output}/").split(), spark)


@pytest.fixture
def categories(spark, output, run):
    entries_df = make_df(
        spark, "entry_no long, description string, category string", [(1, "LAMP", "4")]
    )
    entries_df.write.parquet(f"{output}/entries")
    run("load-categories @entries @categories")


def test_features_score_and_monitor_commands_process_live_lines(
    spark, output, small_data, run, categories
):
    make_df(spark, LIVE_LINES, [live_line(1), live_line(2)]).write.parquet(
        f"{output}/live"
    )
    run(
        "features --no-training --serving-input @live --serving-output @serving"
        " --categories @categories --store @store"
    )
    run(
        f"score @live @scored --store @store --models {small_data}/segment_centres.parquet"
    )
    predictions = read_table(spark, f"{output}/scored/predictions").collect()
    assert [(row.line_count, row.categ_4) for row in predictions] == [(2, 4), (2, 4)]
    run("monitor @scored/predictions @monitors main")
    assert [
        row.records
        for row in read_table(spark, f"{output}/monitors/main/windows").collect()
    ] == [2]


def test_each_ingested_line_produces_feature_row_or_is_quarantined(
    spark, output, run, categories
):
    Path(output, "drop").mkdir()
    lines = [f"1,LAMP,{quantity},2,1/1/2023 9:00" for quantity in (1, 2, "x", 3)]
    header = "CustomerID,Description,Quantity,UnitPrice,InvoiceDate"
    Path(output, "drop", "a.csv").write_text("\n".join([header, *lines]))
    run("ingest @drop @ingested")
    run(
        "features --no-serving --training-input @ingested/lines --training-output @training"
        " --categories @categories"
    )
    history_df = read_table(spark, f"{output}/training/history").select(
        "record_no", "sum_amount"
    )
    assert dict(history_df.collect()) == {1: 2, 2: 8, 4: 20}
    assert [
        row.record_no
        for row in read_table(spark, f"{output}/training/quarantine").collect()
    ] == [3]


def test_backlog_is_processed_in_id_order_regardless_of_file_order(
    spark, output, run, categories
):
    for event_id in (3, 1, 2):
        line_df = make_df(spark, LIVE_LINES, [live_line(event_id)])
        line_df.coalesce(1).write.parquet(f"{output}/live", mode="append")
    run(
        "features --no-training --serving-input @live --serving-output @out"
        " --categories @categories"
    )
    history_df = read_table(spark, f"{output}/out/history")
    assert dict(history_df.select("event_id", "line_count").collect()) == {
        1: 1,
        2: 2,
        3: 3,
    }


def test_missing_input_column_raises_schema_error(spark, output, run):
    make_df(spark, SCORING_LOG, [make_scoring_record(1, 5)]).drop(
        "record_id"
    ).write.parquet(f"{output}/log")
    with pytest.raises(SchemaError, match="record_id should be bigint but is absent"):
        run("monitor @log @monitors main")


def test_incremental_ingest_extends_feature_history(spark, output, run, categories):
    Path(output, "drop").mkdir()
    header = "CustomerID,Description,Quantity,UnitPrice,InvoiceDate"
    for name, price in (("first.csv", 3), ("second.csv", 50)):
        Path(output, "drop", name).write_text(
            f"{header}\n1,LAMP,1,{price},1/1/2023 9:00"
        )
        run("ingest @drop @ingested --categories @categories")
    history_df = read_table(spark, f"{output}/ingested/features/history")
    assert dict(history_df.select("file_path", "sum_amount").collect()) == {
        "first.csv": 3,
        "second.csv": 9,
    }


def test_latency_command_queries_monitor_by_time_range(spark, output, run, capsys):
    make_df(spark, SCORING_LOG, [make_scoring_record(1, 60_000, 7)]).write.parquet(
        f"{output}/log"
    )
    run("monitor @log @monitors main --topics predictions")
    run("latency @monitors main 0 60000")
    topic, body = capsys.readouterr().out.split()
    assert (topic, json.loads(body)["avgTime"]) == ("predictions", 7)


def test_pushes_are_stored_archived_and_compacted(spark, output, run):
    make_df(spark, FEATURE_PUSHES, [push(1), push(2), push(2)]).write.parquet(
        f"{output}/pushes"
    )
    run("store @pushes @online")
    run("archive shard @pushes @kept --rows-per-file 1")
    run("compact @kept/archive @compacted")
    compacted_df = read_table(spark, f"{output}/compacted")
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (2, 1)
    assert read_table(spark, f"{output}/online/store").first().push_id == 2


def test_queries_and_presets_run_by_name(spark, output, small_data, run):
    run(f"query latency_by_minute {small_data} --table @minutes")
    run("synthesize live_lines 5 @made")
    assert "latency_mean" in read_table(spark, f"{output}/minutes").columns
    assert read_table(spark, f"{output}/made/rows").count() == 5


def test_enabled_flow_requires_path_arguments(run, capsys):
    with pytest.raises(SystemExit):
        run("features --categories @categories --no-serving")
    assert "--training-input" in capsys.readouterr().err
