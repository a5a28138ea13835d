"""The command line: one command per job. It ends with status 1 if the job fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from termtrail.domain import PASSING_GRADE, Thresholds
from termtrail.errors import InvalidInputError, MissingSourceError
from termtrail.operators import metrics_reading, sheets
from termtrail.operators.forest import DEEP_FOREST, SHALLOW_FOREST, ForestSettings
from termtrail.operators.splits import TEST_SHARE
from termtrail.plans import ingestion, merging, scoring, training, trajectories
from termtrail.queries.catalog import QUERIES
from termtrail.session import build_session
from termtrail.sources import files
from termtrail.sources.documents import read_documents
from termtrail.sources.inbox import read_inbox
from termtrail.sources.model_store import load_model
from termtrail.sources.outputs import Output
from termtrail.sources.records import read_records
from termtrail.sources.scratch import temporary_stages
from termtrail.sources.tables import read_parquet, table_path
from termtrail.sources.versioned import obsolete_folders
from termtrail.streaming.batches import Pace, StreamJob
from termtrail.streaming.inbox import InboxStream
from termtrail.streaming.requests import OutcomeStream, ScoringStream
from termtrail.streaming.students import StudentStateStream
from termtrail.streaming.transitions import TransitionStream

logger = logging.getLogger("termtrail")

Arguments = argparse.Namespace
FILE_FORMATS = {"csv": sheets.CSV, "xlsx": sheets.WORKBOOK}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        spark = build_session(args.master)
        with temporary_stages(spark):
            if (summary := args.command(spark, args)) is not None:
                summary.show(truncate=False)
    except (MissingSourceError, InvalidInputError) as error:
        logger.error("%s", error)
        return 1
    except Exception:
        logger.exception("The job failed")
        return 1
    return 0


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """From raw term records to a checkpoint, a transition matrix and an evaluated forest."""
    return training.full_run(
        spark,
        args.input,
        args.output,
        _thresholds(args),
        _build_forest_settings(args),
        args.test_share,
    )


def build(spark: SparkSession, args: Arguments) -> None:
    """Clean raw term records, run the automaton and replace the checkpoint."""
    trajectories.build_checkpoint(
        read_records(spark, args.input), args.output, _thresholds(args)
    )


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new and late term records into the checkpoint: a numbered Parquet table, or CSV files and workbooks."""
    if _is_parquet_source(spark, args.input) and not files.exists(
        spark, table_path(args.input, "workbooks")
    ):
        changes = merging.merge_records(
            read_parquet(spark, args.input), args.output, _thresholds(args)
        )
    else:
        changes = merging.merge_files(spark, args.input, args.output, _thresholds(args))
    return changes.groupBy("action").count()


def export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the checkpoint of the input folder as plain CSV files, in student and term order."""
    return (
        trajectories.export_checkpoint(spark, args.input, args.output).groupBy().count()
    )


def obsolete(spark: SparkSession, args: Arguments) -> None:
    """List the folders of the output's tables that earlier runs left behind and that may be deleted."""
    for folder in obsolete_folders(spark, args.output):
        print(folder)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Validate and process every file of an inbox."""
    kind = FILE_FORMATS[args.format]
    ingestion.ingest_files(
        read_inbox(spark, args.input, kind), kind, args.output, _thresholds(args)
    )


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and cross-validate on one checkpoint: the input, or else the latest one in the archive."""
    return training.train_from_checkpoint(
        spark,
        args.archive,
        args.output,
        args.input,
        _build_forest_settings(args),
        args.test_share,
    )


def train_folder(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the deeper forest on all checkpoint files of a folder."""
    return training.train_from_folder(
        spark, args.input, args.output, _build_forest_settings(args), args.test_share
    )


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer prediction requests with a saved model: a Parquet table of bodies, or JSON files of events."""
    if _is_parquet_source(spark, args.input):
        responses = scoring.score_backlog(
            read_parquet(spark, args.input), args.model, args.output
        )
    else:
        responses = scoring.score_event_files(
            spark, args.input, args.model, args.output, args.whole_files
        )
    return responses.groupBy("outcome").count()


def score_forms(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer a table of advisors' forms with a saved model."""
    answers = scoring.score_forms(
        read_parquet(spark, args.input), args.model, args.output
    )
    return Output(args.output).table("answers", answers).groupBy("outcome").count()


def panel(spark: SparkSession, args: Arguments) -> DataFrame:
    """Collect the headline figures of metrics documents."""
    figures = metrics_reading.summary_metrics(read_documents(spark, args.input))
    return Output(args.output).table("panel", figures).drop("reporte_clasificacion")


def watch_inbox(spark: SparkSession, args: Arguments) -> None:
    """Publish the trajectories of each file as it arrives."""
    _run_stream(
        InboxStream(spark, args.output, FILE_FORMATS[args.format], _thresholds(args)),
        args,
    )


def watch_students(spark: SparkSession, args: Arguments) -> None:
    """Keep every student's state current from a stream of raw term records."""
    _run_stream(StudentStateStream(spark, args.output, _thresholds(args)), args)


def watch_transitions(spark: SparkSession, args: Arguments) -> None:
    """Keep the Markov matrix current from a stream of labelled rows."""
    _run_stream(TransitionStream(spark, args.output), args)


def watch_requests(spark: SparkSession, args: Arguments) -> None:
    """Answer a stream of prediction requests with a saved model."""
    _run_stream(ScoringStream(spark, args.output, load_model(spark, args.model)), args)


def watch_outcomes(spark: SparkSession, args: Arguments) -> None:
    """Keep hourly counts of accepted and refused requests."""
    _run_stream(OutcomeStream(spark, args.output), args)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a folder of tables and save its result."""
    return Output(args.output).table(args.name, QUERIES[args.name](spark, args.input))


def _is_parquet_source(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is named like a Parquet table or holds nothing but Parquet files."""
    files.require_exists(spark, path, "source")
    if files.suffix(path) == ".parquet":
        return True
    return (
        files.list_files(spark, path, "*").where("path NOT LIKE '%.parquet'").isEmpty()
    )


def _run_stream(job: StreamJob, args: Arguments) -> None:
    job.start(args.input, Pace(args.every, args.files_per_batch)).awaitTermination()


def _thresholds(args: Arguments) -> Thresholds:
    return Thresholds(args.ppp_threshold, args.ppa_threshold)


def _build_forest_settings(args: Arguments) -> ForestSettings:
    return replace(
        SHALLOW_FOREST,
        n_trees=args.trees,
        max_depth=args.depth,
        max_features=args.features_per_split,
        min_samples_leaf=args.leaf_size,
        seed=args.seed,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termtrail", description="Academic trajectories on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default spark-submit decides",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *options: argparse.ArgumentParser, needs_input: bool = True
    ) -> argparse.ArgumentParser:
        purpose = inspect.getdoc(command)
        added = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=purpose,
            description=purpose,
            parents=options,
        )
        added.add_argument(
            "--input", "-i", required=needs_input, help="file, folder or table to read"
        )
        added.add_argument(
            "--output", "-o", required=True, help="folder for the job's results"
        )
        added.set_defaults(command=command)
        return added

    thresholds, file_format, model, pace = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    thresholds.add_argument(
        "--ppp-threshold",
        type=float,
        default=PASSING_GRADE,
        help="lowest passing term grade",
    )
    thresholds.add_argument(
        "--ppa-threshold",
        type=float,
        default=PASSING_GRADE,
        help="lowest passing cumulative grade",
    )
    file_format.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="csv",
        help="format of the inbox's files",
    )
    model.add_argument("--model", required=True, help="folder of a saved model")
    pace.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep watching, as in '1 minute'; else catch up and stop",
    )
    pace.add_argument(
        "--files-per-batch", type=int, help="most files to read in one batch"
    )

    add(run, thresholds, _build_forest_parser(SHALLOW_FOREST))
    add(build, thresholds)
    add(merge, thresholds)
    add(export)
    add(obsolete, needs_input=False)
    add(ingest, file_format, thresholds)
    add(train, _build_forest_parser(SHALLOW_FOREST), needs_input=False).add_argument(
        "--archive",
        default=".",
        help="folder or table in which to look for the latest checkpoint",
    )
    add(train_folder, _build_forest_parser(DEEP_FOREST))
    add(score, model).add_argument(
        "--whole-files",
        action="store_true",
        help="each JSON file is one event or one array, not one event per line",
    )
    add(score_forms, model)
    add(panel)
    add(watch_inbox, file_format, thresholds, pace)
    add(watch_students, thresholds, pace)
    add(watch_transitions, pace)
    add(watch_requests, model, pace)
    add(watch_outcomes, pace)
    add(query).add_argument(
        "name", choices=QUERIES, metavar="NAME", help=f"one of: {', '.join(QUERIES)}"
    )
    return parser


def _build_forest_parser(defaults: ForestSettings) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--trees", type=int, default=defaults.n_trees, help="number of trees"
    )
    options.add_argument(
        "--depth", type=int, default=defaults.max_depth, help="greatest depth of a tree"
    )
    options.add_argument(
        "--features-per-split",
        default=defaults.max_features,
        help="a count, sqrt, log2 or all",
    )
    options.add_argument(
        "--leaf-size",
        type=int,
        default=defaults.min_samples_leaf,
        help="fewest samples in a leaf",
    )
    options.add_argument(
        "--test-share", type=float, default=TEST_SHARE, help="share of samples held out"
    )
    options.add_argument(
        "--seed",
        type=int,
        default=defaults.seed,
        help="seed of the split and the forest",
    )
    return options
