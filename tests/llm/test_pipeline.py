from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_jaccard import all_links, brute_force_components
from tests.support import make_df, read_parquet_rows
from tillflow.llm.token_store import read_token_store
from tillflow.llm.workspace import Workspace


def test_each_stage_processes_previous_stage_output(spark, small_data, output):
    source_df = spark.read.parquet(f"{small_data}/documents.parquet")
    edge_case_rows = [
        {"doc_id": -1},
        {"doc_id": -2, "text": ""},
        *[{"doc_id": -3, "text": "twice"}] * 2,
    ]
    docs = with_conflicting_columns(
        source_df.union(make_df(spark, source_df.schema, edge_case_rows)),
        "score",
        "leaks",
    )
    columns = docs.columns
    snapshots = [sorted(docs.collect(), key=lambda row: row.doc_id)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, small_data).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
        snapshots.append(sorted(docs.collect(), key=lambda row: row.doc_id))
    raw, non_toxic, deduped, decontaminated, mixed, exported = snapshots

    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(small_data, "labels")
    }
    counts_before, counts_after = (
        Counter(labels.get(row.doc_id) for row in rows) for rows in (raw, non_toxic)
    )
    assert (
        counts_after[1] < counts_before[1] / 2
        and counts_after[0] > 0.9 * counts_before[0]
    )

    component_ids = brute_force_components(
        len(non_toxic), all_links([row.text for row in non_toxic], 5, 0.8)
    )
    assert (
        deduped
        == [row for row, i in zip(non_toxic, component_ids) if row == non_toxic[i]]
        != non_toxic
    )

    items = [row["text"] for row in read_parquet_rows(small_data, "benchmark")]
    assert decontaminated == [
        row for row in deduped if not any(item in (row.text or "") for item in items)
    ]
    assert len(decontaminated) < len(deduped)

    assert set(mixed) < set(decontaminated) and len(mixed) > len(set(mixed))
    exported.sort(key=lambda row: row.start)
    assert [row.doc_id for row in exported] == [row.doc_id for row in mixed]
    assert [row.start for row in exported] == [
        0,
        *accumulate(row.n_tokens for row in exported[:-1]),
    ]


def test_run_handles_empty_tables(spark, small_data, output):
    for table in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{small_data}/{table}.parquet")
        df.limit(0).write.parquet(f"{output}/{table}.parquet")
    exported_df = corpus_pipeline.run(spark, output, f"{output}/store")
    assert read_token_store(spark, f"{output}/store").isEmpty()
    assert (
        exported_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and exported_df.isEmpty()
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_data, output, monkeypatch, capsys
):
    calls = []

    def first_ten(spark, docs, sf_dir):
        calls.append("first_ten")
        return docs.orderBy("doc_id").limit(10)

    def fails_once(spark, docs, sf_dir):
        calls.append("fails_once")
        return (
            docs
            if len(calls) > 2
            else docs.filter("doc_id = bigint(raise_error('outage'))")
        )

    stages = [
        ("first_ten", first_ten),
        ("fails_once", fails_once),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    argv = [small_data, f"{output}/store", "--progress", f"{output}/progress"]
    with pytest.raises(Exception, match="outage"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["first_ten", "fails_once", "fails_once"]
    token_count = sum(
        row.n_tokens for row in read_token_store(spark, f"{output}/store").collect()
    )
    assert capsys.readouterr().out == f"10 documents, {token_count} tokens\n"


def test_workspace_deletes_only_temporary_outputs(spark):
    with Workspace(spark, "test") as workspace:
        temp_df = workspace.store(spark.range(3), "passing")
        retained_df = workspace.store(temp_df, "kept", keep=True)
        files = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (temp_df, retained_df)
        ]
    assert [file.exists() for file in files] == [
        False,
        True,
    ] and retained_df.count() == 3
