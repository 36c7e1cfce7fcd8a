"""k-NN predictions from the `neighbors` column of a search. Voting needs no further shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, explode, expr, lit, try_divide

from flowlens.operators.metrics import binary_scores
from flowlens.operators.splits import TEST, VALID, part
from flowlens.runtime import create_local_dataframe
from flowlens.schema import BENIGN, MALWARE

METRICS = ("recall", "precision", "accuracy")

# If the nearest neighbour is at distance 0, only neighbours at that distance vote.
_INVERSE_DISTANCE_WEIGHT_SQL = (
    "if(neighbors[0].distance = 0, double(n.distance = 0), 1 / n.distance)"
)


def vote(k: int | str | None = None, weighted: bool = False) -> Column:
    """Return the majority label of the first `k` neighbours, breaking ties by the smaller label.

    `k` is an integer or a column name; if omitted, all neighbours vote. With `weighted`, votes
    are weighted by inverse distance.
    """
    neighbors_sql = "neighbors" if k is None else f"slice(neighbors, 1, {k})"
    weight_sql = _INVERSE_DISTANCE_WEIGHT_SQL if weighted else "1D"
    negated_votes_sql = f"aggregate({neighbors_sql}, 0D, (total, n) -> if(n.label = c, total - {weight_sql}, total))"
    candidate_sql = f"named_struct('deficit', {negated_votes_sql}, 'label', c)"
    candidates_sql = (
        f"transform(array_distinct({neighbors_sql}.label), c -> {candidate_sql})"
    )
    return expr(f"array_min({candidates_sql}).label")


def with_prediction(
    neighbors_df: DataFrame, k: int | None = None, weighted: bool = False
) -> DataFrame:
    """Add a `prediction` column computed by `vote`."""
    return neighbors_df.withColumn("prediction", vote(k, weighted))


def count_votes(label: Column | object) -> Column:
    """Count the neighbours with the given label."""
    return array_size(
        F.filter("neighbors", lambda neighbor: neighbor["label"] == label)
    )


def class_probabilities(neighbors_df: DataFrame, classes: Sequence) -> DataFrame:
    """Return one row per query and `label` in `classes`, with its `votes` and `probability`."""
    label_type = (
        neighbors_df.schema["neighbors"]
        .dataType.elementType["label"]
        .dataType.simpleString()
    )
    return (
        neighbors_df.withColumn(
            "label", explode(lit(list(classes)).cast(f"array<{label_type}>"))
        )
        .withColumn("votes", count_votes(col("label")))
        .withColumn("probability", try_divide("votes", array_size("neighbors")))
        .drop("neighbors")
    )


def k_sweep(
    neighbors_df: DataFrame, label: str, k_values: Sequence[int], weighted: bool = False
) -> DataFrame:
    """Compute binary metrics per `k` from one search with at least `max(k_values)` neighbours."""
    predictions_df = predictions_by_k(
        neighbors_df.select(label, "neighbors"), k_values, weighted
    )
    return binary_scores(
        predictions_df,
        label,
        ["k"],
        create_local_dataframe(neighbors_df.sparkSession, zip(k_values), "k int"),
    )


def predictions_by_k(
    neighbors_df: DataFrame, k_values: Sequence[int], weighted: bool = False
) -> DataFrame:
    """Return one row per query and `k`, replacing `neighbors` with the malware `prediction`."""
    weight_sql = _INVERSE_DISTANCE_WEIGHT_SQL if weighted else "1D"
    malware_votes_sql = f"so_far.pro + if(n.label = {MALWARE}, {weight_sql}, 0)"
    benign_votes_sql = f"so_far.con + if(n.label = {MALWARE}, 0, {weight_sql})"
    # In one pass over the neighbours, build a string whose k-th digit is the prediction for k.
    predictions_sql = f"""aggregate(
        neighbors,
        named_struct('pro', 0D, 'con', 0D, 'digits', ''),
        (so_far, n) -> named_struct('pro', {malware_votes_sql}, 'con', {benign_votes_sql},
            'digits', so_far.digits || if({malware_votes_sql} > {benign_votes_sql}, '{MALWARE}', '{BENIGN}'))).digits"""
    other_columns = neighbors_df.drop("neighbors").columns
    return (
        neighbors_df.select(*other_columns, expr(predictions_sql).alias("_verdicts"))
        .selectExpr("*", f"explode(array({', '.join(map(str, k_values))})) AS k")
        .select(
            *other_columns,
            "k",
            expr("try_cast(right(left(_verdicts, k), 1) AS int) AS prediction"),
        )
    )


def best_k(sweep_df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return the `k` with the highest `score` for each `metric` in a sweep, including ties."""
    scores_df = sweep_df.unpivot("k", list(metrics), "metric", "score")
    max_score = F.max("score").over(Window.partitionBy("metric"))
    best_df = scores_df.withColumn("highest", max_score).filter("score = highest")
    return best_df.select("metric", "k", "score")


def tuned_test_scores(
    neighbors_df: DataFrame, label: str, k_values: Sequence[int], weighted: bool = False
) -> DataFrame:
    """Select the smallest k with the best validation recall and evaluate it on the test split."""
    sweep_df = k_sweep(part(neighbors_df, VALID), label, k_values, weighted)
    k, recall = sweep_df.orderBy(desc("recall"), "k").select("k", "recall").first()
    scores_df = binary_scores(
        with_prediction(part(neighbors_df, TEST), k, weighted), label
    )
    return scores_df.select(lit(k).alias("k"), lit(recall).alias("valid_recall"), "*")
