"""DuckDB reference queries for kNN. They compute all pairwise distances, so suit small tables only."""

from collections.abc import Sequence

from flowlens.plans.profiles_sql import PROFILE_TABLES
from flowlens.plans.sampling_sql import SPLIT_TABLES
from flowlens.schema import ADDRESS_COLUMNS, FLOW_COLUMNS

_SQUARED_DIFF_TERM = "(q.{0} - t.{0}) * (q.{0} - t.{0})"
_MANHATTAN_TERM = "abs(q.{0} - t.{0})"
_CANBERRA_TERM = "coalesce(abs(q.{0} - t.{0}) / nullif(abs(q.{0}) + abs(t.{0}), 0), 0)"
_NON_COLLINEAR_SQUARED_DIFF_TERM = (
    f"if(list_contains(q.redundant, '{{0}}'), 0, {_SQUARED_DIFF_TERM})"
)

_SCORE_AGGREGATES = """
    count(*) FILTER (malware = 0 AND prediction = 0) AS tn,
    count(*) FILTER (malware = 0 AND prediction = 1) AS fp,
    count(*) FILTER (malware = 1 AND prediction = 0) AS fn,
    count(*) FILTER (malware = 1 AND prediction = 1) AS tp,
    coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision"""


def _nearest(
    table_name: str,
    k: int,
    distance_term: str = _SQUARED_DIFF_TERM,
    features: Sequence[str] = FLOW_COLUMNS,
) -> str:
    """Build SQL for each held-out row's `k` nearest training rows; `total` sums the distance terms."""
    distance_expr = " + ".join(map(distance_term.format, features))
    return f"""
    SELECT flow_id, split, malware, app, unnest(nearest, recursive := true),
           generate_subscripts(nearest, 1)::INTEGER AS place
    FROM (SELECT q.flow_id, q.split, q.malware, q.app,
                 min({{'total': {distance_expr}, 'neighbor_id': t.flow_id, 'label': t.malware}}, {k})
                     AS nearest
          FROM {table_name} q JOIN {table_name} t ON q.split <> 'train' AND t.split = 'train' GROUP BY ALL)"""


def _majority_vote_sql(neighbors_sql: str) -> str:
    return f"""
    SELECT flow_id, malware, app, (2 * sum(label) > count(*))::INTEGER AS prediction
    FROM ({neighbors_sql}) GROUP BY ALL"""


def _scores_by_k_sql(distance_term: str = _SQUARED_DIFF_TERM, weight: str = "1") -> str:
    return f"""
    WITH {SPLIT_TABLES},
    weighted AS (SELECT *, {weight} AS weight FROM ({_nearest("three_way_scaled", 51, distance_term)})),
    voted AS (
        SELECT split, k::INTEGER AS k, flow_id, malware,
               (sum(weight * label ORDER BY place)
                > sum(weight * (1 - label) ORDER BY place))::INTEGER AS prediction
        FROM weighted JOIN range(1, 52, 2) ks(k) ON place <= k GROUP BY ALL)
    SELECT split, k, {_SCORE_AGGREGATES} FROM voted GROUP BY split, k"""


def _tuned_scores_sql(
    distance_term: str = _SQUARED_DIFF_TERM, weight: str = "1"
) -> str:
    return f"""
    WITH scores AS ({_scores_by_k_sql(distance_term, weight)})
    SELECT k, valid_recall, scores.* EXCLUDE (split, k)
    FROM (SELECT k, recall AS valid_recall FROM scores WHERE split = 'valid'
          ORDER BY recall DESC, k LIMIT 1)
    JOIN scores USING (k) WHERE split = 'test'"""


_FIVE_NEAREST = _nearest("two_way_scaled", 5)
_MAJORITY_VOTES = _majority_vote_sql(_FIVE_NEAREST)
_CLASSES = "(SELECT list(DISTINCT malware) FROM two_way WHERE split = 'train')"

NEAREST_NEIGHBORS = f"""
WITH {SPLIT_TABLES}
SELECT flow_id AS query_id, place AS neighbor_rank, neighbor_id, sqrt(total) AS distance
FROM ({_FIVE_NEAREST})"""

PREDICTIONS = (
    f"WITH {SPLIT_TABLES} SELECT flow_id, malware, prediction FROM ({_MAJORITY_VOTES})"
)

PROBABILITIES = f"""
WITH {SPLIT_TABLES}
SELECT flow_id, class AS label, count(*) FILTER (n.label = class)::INTEGER AS votes,
       votes / count(*) AS probability
FROM (SELECT *, unnest({_CLASSES}) AS class FROM ({_FIVE_NEAREST})) n GROUP BY flow_id, class"""

CONFUSION_MATRIX = f"""
WITH {SPLIT_TABLES}
SELECT actual, predicted, count(flow_id) AS n_rows
FROM (SELECT actual, unnest({_CLASSES}) AS predicted FROM (SELECT unnest({_CLASSES}) AS actual))
LEFT JOIN ({_MAJORITY_VOTES}) ON malware = actual AND prediction = predicted GROUP BY ALL"""

SCORES = f"WITH {SPLIT_TABLES} SELECT {_SCORE_AGGREGATES} FROM ({_MAJORITY_VOTES})"

SCORES_BY_APP = f"WITH {SPLIT_TABLES} SELECT app, {_SCORE_AGGREGATES} FROM ({_MAJORITY_VOTES}) GROUP BY app"

SCALING_EFFECT = f"""
WITH {SPLIT_TABLES}
SELECT flow_id AS query_id, neighbor_id, raw.place AS raw_rank, scaled.place AS scaled_rank
FROM ({_nearest("two_way", 5, features=ADDRESS_COLUMNS)}) raw
FULL JOIN ({_nearest("two_way_scaled", 5, features=ADDRESS_COLUMNS)}) scaled
  USING (flow_id, neighbor_id)"""

VALIDATION_SCORES = (
    f"SELECT * EXCLUDE (split) FROM ({_scores_by_k_sql()}) WHERE split = 'valid'"
)

BEST_K = f"""
SELECT * FROM (
    SELECT unnest(['recall', 'precision', 'accuracy']) AS metric, k,
           unnest([recall, precision, accuracy]) AS score
    FROM ({VALIDATION_SCORES}))
QUALIFY score = max(score) OVER (PARTITION BY metric)"""

TUNED_SCORES = _tuned_scores_sql()

DISTANCE_WEIGHTED_SCORES = _tuned_scores_sql(
    weight="if(min(total) OVER (PARTITION BY flow_id) = 0, (total = 0)::DOUBLE, 1 / sqrt(total))"
)

CANBERRA_SCORES = _tuned_scores_sql(_CANBERRA_TERM)

MANHATTAN_SCORES = _tuned_scores_sql(_MANHATTAN_TERM)

SCORES_WITHOUT_COLLINEAR = f"""
WITH {SPLIT_TABLES}, {PROFILE_TABLES},
marked AS (SELECT *, (SELECT list(later_feature) FROM collinear) AS redundant FROM two_way_scaled)
SELECT 'all' AS feature_set, 14 AS n_features, {_SCORE_AGGREGATES} FROM ({_MAJORITY_VOTES})
UNION ALL
SELECT 'reduced', 14 - (SELECT count(DISTINCT later_feature) FROM collinear)::INTEGER, {_SCORE_AGGREGATES}
FROM ({_majority_vote_sql(_nearest("marked", 5, _NON_COLLINEAR_SQUARED_DIFF_TERM))})"""
