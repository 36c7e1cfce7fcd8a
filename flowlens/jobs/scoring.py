"""Train the malware and application decision trees, and score new traffic with the saved models."""

from functools import partial

from pyspark.sql import DataFrame

from flowlens.jobs.loading import write_table
from flowlens.operators.features import try_cast_features, materialize_feature_table
from flowlens.operators.splits import (
    HOLDOUT_SEED,
    TRAIN,
    holdout_split,
    part,
    precomputed_shuffle_key,
)
from flowlens.operators.trees.growth import fit_tree
from flowlens.operators.trees.model import TreeModel
from flowlens.operators.trees.pruning import Alpha, prune
from flowlens.runtime import run_concurrently, snapshot
from flowlens.schema import ADDRESS_COLUMNS, FLOW_COLUMNS
from flowlens.settings import APP_TASK, MALWARE_TASK, Task
from flowlens.sources.filesystem import require_empty_folder


def build_holdout_split(flows: DataFrame, task: Task, *extra_columns: str) -> DataFrame:
    """Split a task's flows 80/20, keeping `flow_id`, the features, the label and `extra_columns`."""
    columns = ["flow_id", *task.features, task.label, *extra_columns]
    shuffle_key = precomputed_shuffle_key("flow_id", HOLDOUT_SEED)
    return holdout_split(
        materialize_feature_table(flows, task.feature_set, columns, shuffle_key),
        "flow_id",
    )


def train_and_save(flows: DataFrame, models_dir: str, alpha: Alpha = 0) -> None:
    """Fit both trees on their training splits and save them as `malware` and `app` in `models_dir`."""

    def train(task: Task) -> None:
        tree = fit_tree(
            part(build_holdout_split(flows, task), TRAIN), task.features, task.label
        )
        prune(tree, alpha).save(f"{models_dir}/{task.name}")

    require_empty_folder(flows.sparkSession, models_dir)
    run_concurrently(
        flows.sparkSession, partial(train, MALWARE_TASK), partial(train, APP_TASK)
    )


def score_reports(reports: DataFrame, models_dir: str, output_dir: str) -> DataFrame:
    """Deduplicate reports, score them with the trees in `models_dir` and write the predictions.

    A prediction is null if the report is missing one of that tree's features. The application tree
    is trained only on TCP traffic, so its prediction is null for other protocols.
    """
    require_empty_folder(reports.sparkSession, output_dir)
    input_exprs = (
        "report_id",
        "conversation_id",
        "protocol = 'TCP' AS is_tcp",
        *FLOW_COLUMNS,
    )
    typed_reports = try_cast_features(reports, ADDRESS_COLUMNS)
    scored = typed_reports.selectExpr(*input_exprs).dropDuplicates(["report_id"])
    for task, passthrough_columns in (
        (MALWARE_TASK, APP_TASK.features),
        (APP_TASK, [MALWARE_TASK.name]),
    ):
        model = TreeModel.load(reports.sparkSession, f"{models_dir}/{task.name}")
        if model.rereads_rows():
            scored = snapshot(scored)
        output_columns = [
            "report_id",
            "conversation_id",
            "is_tcp",
            *passthrough_columns,
            "prediction",
        ]
        scored = model.predict(scored, columns=output_columns).withColumnRenamed(
            "prediction", task.name
        )
    predictions = scored.selectExpr(
        "report_id",
        "conversation_id",
        "malware AS malware_prediction",
        "if(is_tcp, app, NULL) AS app_prediction",
    )
    return write_table(predictions, output_dir)
