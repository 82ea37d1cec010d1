"""Run a job from the command line. Spark's settings come from spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow import queries, schemas
from tillflow.models.segments import SegmentModel
from tillflow.models.supplied import remote_model
from tillflow.plans import application, ingest, monitoring, serving, synthesis, training
from tillflow.session import build_session
from tillflow.sources.archive import LARGE_FILE_ROWS, compact_archive
from tillflow.sources.presets import PRESETS
from tillflow.sources.tables import Table, read_table, stream_table
from tillflow.sources.topics import Topic, as_topic_records
from tillflow.streaming import archive, avro_features, avro_scoring, features, scoring
from tillflow.streaming.ingest import start_files_to_features, start_folder_ingest
from tillflow.streaming.monitoring import start_latency_monitor
from tillflow.streaming.runner import await_all

_ARCHIVES = {
    "shard": (archive.start_shard_archive, schemas.FEATURE_PUSHES),
    "time": (archive.start_time_archive, schemas.FEATURE_PUSHES),
    "lines": (archive.start_line_archive, schemas.RAW_LINES),
}
_AVRO_FLOWS = {
    "training": avro_features.start_training,
    "serving": avro_features.start_serving,
}

PARSER = argparse.ArgumentParser(prog="tillflow", description=__doc__)
_SUBPARSERS = PARSER.add_subparsers(title="jobs", metavar="JOB", required=True)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    args = PARSER.parse_args(argv)
    args.run(spark or build_session(f"tillflow {args.run.__name__.strip('_')}"), args)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``tillflow.queries``, keyed by name."""
    module_names = [module.name for module in pkgutil.iter_modules(queries.__path__)]
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}")
        for name in module_names
        if name != "inputs" and not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _argument(name: str, description: str, **options) -> tuple[str, dict]:
    return name, {"help": description, **options}


def _command(name: str, *arguments: tuple[str, dict]) -> Callable:
    def register(handler: Callable) -> Callable:
        parser = _SUBPARSERS.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler)
        for argument, options in arguments:
            parser.add_argument(argument, **options)
        return handler

    return register


_FOLDER_ARG = _argument("folder", "drop folder of invoice CSV files")
_OUTPUT_ARG = _argument("output", "folder for the job's tables, state and checkpoint")
_CATEGORIES_ARG = _argument("--categories", "category lookup table", required=True)
_STRICT_ARG = _argument(
    "--strict", "fail on a line instead of quarantining it", action="store_true"
)
_INTERVAL_ARG = _argument(
    "--interval", "keep running, e.g. '1 minute'; by default stop when caught up"
)
_MODEL_ARG = _argument("--model", "name of the segmentation model", default="current")
_ROWS_PER_FILE_ARG = _argument(
    "--rows-per-file", "file size limit", type=int, default=LARGE_FILE_ROWS
)


@_command(
    "ingest",
    _FOLDER_ARG,
    _OUTPUT_ARG,
    _argument(
        "--categories", "category lookup table, to build training features as well"
    ),
    _INTERVAL_ARG,
)
def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the new files of a drop folder to the raw line table."""
    input_dir = args.folder
    output_dir = args.output
    interval = args.interval
    if args.categories:
        await_all(
            start_files_to_features(
                spark, input_dir, args.categories, output_dir, interval
            )
        )
    else:
        await_all(start_folder_ingest(spark, input_dir, output_dir, interval))


@_command(
    "publish",
    _FOLDER_ARG,
    _OUTPUT_ARG,
    _argument(
        "--formats",
        "encodings",
        nargs="+",
        choices=ingest.LINE_ENCODERS,
        default=["avro"],
    ),
)
def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the files of a drop folder into schema-framed messages."""
    ingest.publish_folder(spark, args.folder, args.output, args.formats)


@_command(
    "load-categories",
    _argument("entries", "table of entry_no, description and category"),
    _argument("table", "category lookup table to update"),
)
def _load_categories(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a category file into the lookup table."""
    ingest.load_categories(read_table(spark, args.entries), args.table)


@_command(
    "backfill",
    _argument("flow", "feature flow", choices=("training", "serving")),
    _argument("lines", "table of raw lines for training, or of live lines for serving"),
    _OUTPUT_ARG,
    _CATEGORIES_ARG,
    _STRICT_ARG,
)
def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a feature history from stored lines."""
    lines_df = read_table(spark, args.lines)
    categories_df = read_table(spark, args.categories)
    if args.flow == "training":
        training.backfill_training_features(
            lines_df, categories_df, args.output, args.strict
        )
    else:
        serving.backfill_serving_features(lines_df, categories_df, args.output)


@_command(
    "features",
    *[
        argument
        for flow in ("training", "serving")
        for argument in (
            _argument(
                f"--{flow}-input", f"table or Parquet folder of the {flow} lines"
            ),
            _argument(f"--{flow}-output", f"folder for the {flow} flow"),
            _argument(
                f"--no-{flow}", f"switch the {flow} flow off", action="store_true"
            ),
        )
    ],
    _argument("--store", "online table for the serving flow to keep current"),
    _CATEGORIES_ARG,
    _STRICT_ARG,
    _INTERVAL_ARG,
)
def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the training and serving feature streams side by side."""

    def build_flow(name: str, schema: StructType) -> features.Flow:
        if getattr(args, f"no_{name}"):
            return features.Flow(None, None, enabled=False)
        input_dir = getattr(args, f"{name}_input")
        output_dir = getattr(args, f"{name}_output")
        if not (input_dir and output_dir):
            PARSER.error(f"give --{name}-input and --{name}-output, or --no-{name}")
        return features.Flow(stream_table(spark, input_dir, schema), output_dir)

    flows = build_flow("training", schemas.RAW_LINES), build_flow(
        "serving", schemas.LIVE_LINES
    )
    await_all(
        features.start_feature_job(
            *flows, args.categories, args.interval, args.strict, args.store
        )
    )


@_command(
    "kafka-features",
    _argument("flow", "feature flow", choices=_AVRO_FLOWS),
    _argument("servers", "Kafka bootstrap servers"),
    _argument("source", "topic of framed Avro lines"),
    _argument("target", "topic for the feature records"),
    _OUTPUT_ARG,
    _CATEGORIES_ARG,
    _INTERVAL_ARG,
)
def _kafka_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one feature flow from topic to topic. Needs the spark-sql-kafka package."""
    records_df = as_topic_records(
        Topic.on_kafka(args.servers, args.source).subscribe(spark)
    )
    start_flow = _AVRO_FLOWS[args.flow]
    target = Topic.on_kafka(args.servers, args.target)
    await_all(
        start_flow(
            records_df, args.categories, args.output, args.interval, args.source, target
        )
    )


@_command(
    "store",
    _argument("pushes", "Parquet folder of feature pushes"),
    _OUTPUT_ARG,
    _INTERVAL_ARG,
)
def _store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the online feature table current from a stream of pushes."""
    pushes_df = stream_table(spark, args.pushes, schemas.FEATURE_PUSHES)
    await_all(scoring.start_online_store(pushes_df, args.output, args.interval))


@_command(
    "score",
    _argument("lines", "Parquet folder that receives the live lines"),
    _OUTPUT_ARG,
    _argument("--store", "online feature table", required=True),
    _argument(
        "--models", "table of named models, or URL of a model server", required=True
    ),
    _MODEL_ARG,
    _INTERVAL_ARG,
)
def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give every live line its customer's features and a segment."""
    if args.models.startswith(("http://", "https://")):
        model = remote_model(
            f"{args.models.rstrip('/')}/v1/models/{args.model}:predict"
        )
    else:
        model = scoring.RegisteredModel(spark, args.models, args.model)
    lines_df = stream_table(spark, args.lines, schemas.LIVE_LINES)
    await_all(
        scoring.start_scoring(lines_df, args.store, model, args.output, args.interval)
    )


@_command(
    "live",
    _argument(
        "messages", "table or Parquet folder of topic records with Avro live lines"
    ),
    _argument("models", "table of named models"),
    _OUTPUT_ARG,
    _CATEGORIES_ARG,
    _MODEL_ARG,
    _INTERVAL_ARG,
)
def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run features, store loader, scoring and monitor, linked by their messages."""
    records_df = stream_table(spark, args.messages, schemas.TOPIC_RECORDS)
    model = scoring.RegisteredModel(spark, args.models, args.model)
    await_all(
        avro_scoring.start_live_application(
            records_df, args.categories, model, args.output, args.interval
        )
    )


@_command(
    "monitor",
    _argument(
        "records", "scoring records, or the predictions or messages of a scoring job"
    ),
    _argument("root", "folder that holds the monitors"),
    _argument("name", "name of this monitor"),
    _argument("--topics", "topics to monitor; by default all", nargs="+"),
    _INTERVAL_ARG,
)
def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep scoring latency per topic and minute."""
    records_df = stream_table(spark, args.records, schemas.SCORING_TIMES)
    if "payload" in records_df.columns:
        (topic,) = args.topics or [monitoring.PREDICTION_TOPIC]
        await_all(
            avro_scoring.start_monitor(
                records_df, args.root, args.name, topic, args.interval
            )
        )
        return
    if "prediction" in records_df.columns:
        records_df = monitoring.as_scoring_times(records_df, "event_id")
    await_all(
        start_latency_monitor(
            records_df, args.root, args.name, args.topics, args.interval
        )
    )


@_command(
    "latency",
    _argument("root", "folder that holds the monitors"),
    _argument("name", "name of the monitor"),
    _argument("start", "first window start, in epoch milliseconds"),
    _argument("end", "last window start, in epoch milliseconds"),
)
def _latency(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a monitor's windows in a time range, as a topic and a JSON object per line."""
    windows_df = read_table(spark, f"{args.root}/{args.name}/windows")
    for window in monitoring.build_latency_report(
        windows_df, args.start, args.end
    ).toLocalIterator():
        print(window.topic, window.body)


@_command(
    "archive",
    _argument(
        "layout", "pushes by shard, pushes by time, or raw lines", choices=_ARCHIVES
    ),
    _argument("rows", "Parquet folder that receives the rows"),
    _OUTPUT_ARG,
    _ROWS_PER_FILE_ARG,
    _INTERVAL_ARG,
)
def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive a stream as partitioned Parquet."""
    start_archive, schema = _ARCHIVES[args.layout]
    stream_df = stream_table(spark, args.rows, schema)
    await_all(start_archive(stream_df, args.output, args.interval, args.rows_per_file))


@_command(
    "compact",
    _argument("archive", "archive with one folder per shard"),
    _argument("table", "where to publish the compacted copy"),
    _argument("--order", "unique column that orders the rows", default="push_id"),
    _ROWS_PER_FILE_ARG,
)
def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy an archive into few large files."""
    archive_df = read_table(spark, args.archive)
    compact_archive(
        archive_df, args.table, args.order, rows_per_file=args.rows_per_file
    )


@_command(
    "synthesize",
    _argument("preset", "kind of rows", choices=PRESETS),
    _argument("rows", "number of rows", type=int),
    _OUTPUT_ARG,
    _argument("--seed", "seed of all draws", type=int, default=synthesis.DEFAULT_SEED),
)
def _synthesize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a repeatable synthetic table."""
    synthesis.write_synthetic_table(
        spark, args.output, args.rows, preset=args.preset, seed=args.seed
    )


@_command(
    "end-to-end",
    _FOLDER_ARG,
    _argument("entries", "table of entry_no, description and category"),
    _argument("lines", "table of live lines"),
    _argument("models", "table of named models"),
    _OUTPUT_ARG,
    _MODEL_ARG,
)
def _end_to_end(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all stages, from invoice files to scored live lines."""
    model = SegmentModel.named(read_table(spark, args.models), args.model)
    entries_df = read_table(spark, args.entries)
    lines_df = read_table(spark, args.lines)
    application.run_application(args.folder, entries_df, lines_df, model, args.output)


@_command(
    "query",
    _argument(
        "name",
        "one of: %(choices)s",
        choices=sorted(get_queries_by_name()),
        metavar="name",
    ),
    _argument("data_dir", "folder of Parquet tables"),
    _argument("--table", "write the result here instead of showing its first rows"),
)
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result_df = get_queries_by_name()[args.name](spark, args.data_dir)
    if args.table:
        Table(spark, args.table).replace(result_df)
    else:
        result_df.show(truncate=False)
