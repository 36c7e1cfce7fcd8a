"""Command-line interface. Each subcommand is a function whose signature defines its arguments."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.conversations import merge_daily_reports
from flowlens.jobs.cross_validation import run_cross_validation
from flowlens.jobs.flow_store import FlowStore
from flowlens.jobs.loading import load_flow_table, write_table
from flowlens.jobs.neighbor_study import run_boundary_study, run_neighbor_study
from flowlens.jobs.scoring import score_reports, train_and_save
from flowlens.jobs.tree_study import run_tree_study
from flowlens.operators.trees.model import TreeModel
from flowlens.plans import (
    archive,
    boundaries,
    neighbors,
    profiles,
    sampling,
    sensors,
    trees,
)
from flowlens.schema import ADDRESS_COLUMNS, FLOW_COLUMNS, REPORT_SCHEMA, REVIEW_SCHEMA
from flowlens.session import build_session
from flowlens.settings import (
    APP_TASK,
    BOUNDARY_COUNTS,
    BOUNDARY_FEATURES,
    DEPTH_LIMITS,
    MALWARE_TASK,
    PRUNING_ALPHAS,
    TCP_MALWARE_TASK,
)
from flowlens.sources.filesystem import require_empty_folder
from flowlens.sources.flow_csv import validate_folder
from flowlens.sources.tables import read_archived_flows
from flowlens.streaming import ingest, monitoring, scoring
from flowlens.streaming.common import StreamOptions, read_parquet_stream

MAX_DISPLAY_ROWS = 300

REPORTS = {
    name: function
    for module in (archive, profiles, sampling, trees, neighbors, boundaries, sensors)
    for name, function in vars(module).items()
    if inspect.getmodule(function) is module
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}

_TASKS = {task.name: task for task in (MALWARE_TASK, TCP_MALWARE_TASK, APP_TASK)}
_ARGUMENTS = {
    "task": {"choices": list(_TASKS), "help": "what to learn, and from which files"},
    "name": {
        "choices": list(REPORTS),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "csv_root": {"help": "folder whose subfolders hold the flow CSV files"},
    "data_dir": {"help": "folder that holds flows.parquet and the other tables"},
    "reports": {"help": "Parquet files of sensor reports"},
    "reviews": {"help": "Parquet files of analysts' verdicts"},
    "models": {"help": "folder of the saved trees"},
    "output": {"help": "folder for the results"},
    "alpha": {"type": float, "help": "pruning strength; 0 keeps the full trees"},
    "depths": {"type": int, "nargs": "+", "help": "depth limits to try; 0 is no limit"},
    "alphas": {
        "type": int,
        "nargs": "+",
        "help": "pruning strengths to try, in thousandths",
    },
    "features": {
        "nargs": 2,
        "choices": FLOW_COLUMNS,
        "metavar": "name",
        "help": "of: %(choices)s",
    },
    "k": {"type": int, "help": "neighbours that vote on each point of the boundary"},
    "ks": {"type": int, "nargs": "+", "help": "numbers of neighbours to try"},
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
}


def validate(spark: SparkSession, csv_root: str) -> DataFrame:
    """Validate flow CSV files and report the status and errors for each file."""
    return validate_folder(spark, csv_root).orderBy("source_file")


def load(spark: SparkSession, task: str, csv_root: str, output: str) -> DataFrame:
    """Load CSV files into a labelled table with row ids, and quarantine malformed lines."""
    return load_flow_table(spark, csv_root, output, _TASKS[task]).files.orderBy(
        "source_file"
    )


def sync(spark: SparkSession, csv_root: str, output: str) -> None:
    """Incrementally load new and modified CSV files into a stored table."""
    print(f"loaded {len(FlowStore(spark, output).load(csv_root))} files")


def tree_study(
    spark: SparkSession,
    task: str,
    csv_root: str,
    output: str,
    depths: Sequence[int | None] = DEPTH_LIMITS,
    alphas: Sequence[int] = tuple(PRUNING_ALPHAS),
) -> DataFrame:
    """Report the accuracy, variance and pruning results of a decision tree."""
    metrics_df = run_tree_study(
        spark, csv_root, output, _TASKS[task], *_parse_tree_params(depths, alphas)
    )
    return metrics_df.orderBy("section", "setting", "metric")


def cross_validate(
    spark: SparkSession,
    csv_root: str,
    output: str,
    task: str = MALWARE_TASK.name,
    depths: Sequence[int | None] = DEPTH_LIMITS,
    alphas: Sequence[int] = tuple(PRUNING_ALPHAS),
) -> DataFrame:
    """Tune a tree's depth limit and pruning strength by cross-validation, and save the best tree."""
    tree_params = _parse_tree_params(depths, alphas)
    cv_results_df = run_cross_validation(
        spark, csv_root, output, _TASKS[task], *tree_params
    )
    return cv_results_df.orderBy("chosen", "n_correct", ascending=False)


def neighbor_study(
    spark: SparkSession,
    csv_root: str,
    output: str,
    features: Sequence[str] = ADDRESS_COLUMNS,
    k: int = 1,
) -> DataFrame:
    """Profile the TCP flows, then evaluate and tune a k-NN malware classifier."""
    metrics_df = run_neighbor_study(spark, csv_root, output, features, k)
    return metrics_df.orderBy("section", "k", "metric")


def boundary_study(
    spark: SparkSession,
    csv_root: str,
    output: str,
    features: Sequence[str] = BOUNDARY_FEATURES,
    ks: Sequence[int] = BOUNDARY_COUNTS,
) -> DataFrame:
    """Report how k smooths the decision boundary of a two-feature k-NN classifier."""
    return run_boundary_study(spark, csv_root, output, features, ks).orderBy("k")


def report(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a built-in report on a data folder and save it with any tables or models it produces."""
    require_empty_folder(spark, output)
    accepts_output = "output" in inspect.signature(REPORTS[name]).parameters
    report_df = REPORTS[name](
        spark, data_dir, **({"output": output} if accepts_output else {})
    )
    return write_table(report_df, f"{output}/report")


def train(spark: SparkSession, data_dir: str, models: str, alpha: float = 0.0) -> None:
    """Train and save the malware and application decision trees."""
    train_and_save(read_archived_flows(spark, data_dir), models, alpha)


def score(spark: SparkSession, reports: str, models: str, output: str) -> None:
    """Classify sensor reports with the saved trees."""
    score_reports(spark.read.schema(REPORT_SCHEMA).parquet(reports), models, output)


def merge_reports(spark: SparkSession, reports: str, output: str) -> None:
    """Upsert sensor reports into a stored table, keeping the latest row per conversation."""
    merge_daily_reports(spark.read.schema(REPORT_SCHEMA).parquet(reports), output)


def watch_csv(
    spark: SparkSession, csv_root: str, output: str, interval: str | None = None
) -> None:
    """Append each incoming CSV file to a stored table."""
    ingest.ingest_folder(
        spark, csv_root, output, StreamOptions(interval)
    ).awaitTermination()


def watch_profile(
    spark: SparkSession, reports: str, output: str, interval: str | None = None
) -> None:
    """Maintain daily summary statistics for every measure in the report stream."""
    stream = _read_report_stream(spark, reports)
    options = StreamOptions(interval)
    monitoring.profile_daily(stream, output, options).awaitTermination()


def watch_tree(
    spark: SparkSession,
    reports: str,
    models: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Classify streaming reports with the saved malware tree."""
    stream = _read_report_stream(spark, reports)
    options = StreamOptions(interval)
    scoring.score_with_tree(
        stream, _malware_model_path(models), output, options
    ).awaitTermination()


def watch_neighbors(
    spark: SparkSession,
    reports: str,
    data_dir: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Classify streaming TCP reports using k-NN over the archived flows."""
    stream = _read_report_stream(spark, reports)
    options = StreamOptions(interval)
    index, scaler = neighbors.build_live_index(spark, data_dir)
    with index:
        scoring.score_with_neighbors(
            stream, index, scaler, output, options
        ).awaitTermination()


def watch_counts(
    spark: SparkSession,
    reports: str,
    models: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Maintain hourly counts of benign and malware reports per sensor."""
    stream = _read_report_stream(spark, reports)
    model = TreeModel.load(spark, _malware_model_path(models))
    options = StreamOptions(interval)
    monitoring.count_classes_hourly(stream, model, output, options).awaitTermination()


def watch_confusion(
    spark: SparkSession,
    reports: str,
    reviews: str,
    models: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the confusion matrix of the saved malware tree against analyst verdicts."""
    streams = _read_report_stream(spark, reports), read_parquet_stream(
        spark, reviews, REVIEW_SCHEMA
    )
    model = TreeModel.load(spark, _malware_model_path(models))
    monitoring.track_confusion(
        *streams, model, output, StreamOptions(interval)
    ).awaitTermination()
    return monitoring.live_confusion_matrix(spark, output)


COMMANDS: tuple[Callable[..., DataFrame | None], ...] = (
    validate,
    load,
    sync,
    tree_study,
    cross_validate,
    neighbor_study,
    boundary_study,
    report,
    train,
    score,
    merge_reports,
    watch_csv,
    watch_profile,
    watch_tree,
    watch_neighbors,
    watch_counts,
    watch_confusion,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    master = args.pop("master")
    try:
        result = command(build_session(f"flowlens {command.__name__}", master), **args)
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "flowlens", description="Load and classify network flows."
    )
    parser.add_argument(
        "--master", help="Spark master; by default, what spark-submit chose"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            arg_spec = _ARGUMENTS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_spec)
            else:
                subparser.add_argument(
                    f"--{parameter.name}", default=parameter.default, **arg_spec
                )
    return parser


def _parse_tree_params(
    depths: Sequence[int | None], alphas: Sequence[int]
) -> tuple[list, dict]:
    return [depth or None for depth in depths], {
        milli: Fraction(milli, 1000) for milli in alphas
    }


def _read_report_stream(spark: SparkSession, reports: str) -> DataFrame:
    return read_parquet_stream(spark, reports, REPORT_SCHEMA)


def _malware_model_path(models: str) -> str:
    return f"{models}/{MALWARE_TASK.name}"
