"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and export.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage but the last returns rows of ``docs`` with all columns
unchanged, including extra ones. Null text is treated as empty, duplicate rows are handled
identically, and empty input produces empty output. See the operator docstrings for details.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.jaccard import drop_near_duplicates
from tillflow.llm.mixing import mix_sources, resample_documents
from tillflow.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    export_and_describe,
    toxicity_model,
)
from tillflow.llm.toxicity import toxicity_score
from tillflow.llm.workspace import Workspace, frugal
from tillflow.operators.skew import repartition_small_input
from tillflow.queries.inputs import load
from tillflow.session import build_session
from tillflow.sources.tables import Table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return repartition_small_input(docs).filter(
        toxicity_score("text", toxicity_model(spark, sf_dir)) < TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles), keeping the lowest ID."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights, dropping those with no words."""
    return resample_documents(docs, mix_sources(docs, SOURCE_WEIGHTS))


def export_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's token IDs as ORC and return its offset, token count and checksum."""
    return export_and_describe(docs, output)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_export", export_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output.

    The token store is written to the new directory ``output``, which defaults to one under
    ``spark.checkpoint.dir``. If ``progress`` is set, intermediate results are checkpointed to
    ``<progress>/<stage>``, and a rerun on the same tables skips the completed stages.
    """
    docs = load(spark, sf_dir, "documents")
    *filter_stages, (export_name, export_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for name, stage in filter_stages:
            if progress is None:
                docs = workspace.store(stage(spark, docs, sf_dir), name)
                continue
            if not (checkpoint := Table(spark, f"{progress}/{name}")).exists():
                with frugal(spark):
                    checkpoint.replace(stage(spark, docs, sf_dir), compression="zstd")
            docs = checkpoint.read()
        return workspace.store(
            export_stage(spark, docs, sf_dir, output), export_name, keep=True
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the exported document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token store")
    parser.add_argument(
        "--progress", help="folder that keeps finished stages, to resume from"
    )
    args = parser.parse_args(argv)
    exported_df = run(
        build_session("corpus-pipeline"), args.data, args.output, args.progress
    )
    doc_count, token_count = exported_df.selectExpr(
        "count(*)", "nvl(sum(n_tokens), 0)"
    ).first()
    print(f"{doc_count} documents, {token_count} tokens")


if __name__ == "__main__":
    main()
