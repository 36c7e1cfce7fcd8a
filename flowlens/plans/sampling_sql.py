"""Splitting, sampling and scaling in DuckDB SQL, written for readability on small tables."""

from flowlens.plans.archive_sql import FEATURE_TABLES, FLOW_LIST
from flowlens.schema import FLOW_COLUMNS


def _stratified_holdout_sql(table: str, holdout_size_expr: str, split_name: str) -> str:
    """Build a query that adds a stratified `split` column to `table`.

    Of its n rows, `holdout_size_expr` (rounded up) go to `split_name` and the rest to 'train'.
    """
    return f"""
    WITH sizes AS (
        SELECT malware, count(*) AS c, (sum(count(*)) OVER ())::BIGINT AS n
        FROM {table} GROUP BY malware),
    floors AS (SELECT *, n - ceil({holdout_size_expr})::BIGINT AS t, c * t // n AS whole FROM sizes),
    quotas AS (
        SELECT malware, whole + (row_number() OVER (ORDER BY c * t % n DESC, malware)
                                 <= t - sum(whole) OVER ())::INTEGER AS quota
        FROM floors)
    SELECT * EXCLUDE (quota),
           if(row_number() OVER (PARTITION BY malware ORDER BY md5('42:' || flow_id)) <= quota,
              'train', '{split_name}') AS split
    FROM {table} JOIN quotas USING (malware)"""


def _scaled(table: str) -> str:
    def build_minmax_expr(column: str) -> str:
        min_expr, max_expr = (
            f"{agg}({column}) FILTER (split = 'train') OVER ()"
            for agg in ("min", "max")
        )
        return f"({column} - {min_expr}) / coalesce(nullif({max_expr} - {min_expr}, 0), 1) AS {column}"

    columns = ", ".join(map(build_minmax_expr, FLOW_COLUMNS))
    return f"SELECT flow_id, split, malware, app, {columns} FROM {table}"


# Shared CTEs: two-way and three-way splits of the TCP flows, each with a min-max scaled variant.
SPLIT_TABLES = f"""{FEATURE_TABLES},
two_way AS ({_stratified_holdout_sql("tcp_rows", "n / 5", "test")}),
first_cut AS ({_stratified_holdout_sql("tcp_rows", "0.15::DOUBLE * n", "test")}),
rest AS (SELECT * EXCLUDE (split) FROM first_cut WHERE split = 'train'),
three_way AS (
    ({_stratified_holdout_sql("rest", "(0.15::DOUBLE / 0.85::DOUBLE) * n", "valid")})
    UNION ALL BY NAME SELECT * FROM first_cut WHERE split = 'test'),
two_way_scaled AS ({_scaled("two_way")}),
three_way_scaled AS ({_scaled("three_way")})"""

HOLDOUT_SPLIT = f"""
WITH {FEATURE_TABLES}
SELECT flow_id, malware,
       if(row_number() OVER (ORDER BY md5('0:' || flow_id) DESC) <= ceil(count(*) OVER () / 5),
          'test', 'train') AS split
FROM malware_rows"""

STRATIFIED_SPLIT = f"WITH {SPLIT_TABLES} SELECT flow_id, malware, split FROM two_way"

THREE_WAY_SPLIT = f"WITH {SPLIT_TABLES} SELECT flow_id, malware, split FROM three_way"

TRAINING_SAMPLE = f"""
WITH {SPLIT_TABLES}
SELECT flow_id, (row_number() OVER (ORDER BY md5('0:' || flow_id)))::INTEGER AS draw,
       {FLOW_LIST}, malware
FROM two_way WHERE split = 'train' QUALIFY draw <= 60"""

SAMPLE_CLASS_COUNTS = f"""
SELECT malware::VARCHAR AS label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM ({TRAINING_SAMPLE}) GROUP BY malware"""

TABLE_SHAPES = f"""
WITH {SPLIT_TABLES}
SELECT dataset, count(malware) AS n_rows, count(*) FILTER (malware = 1) AS n_malware,
       if(dataset = 'malware', 12, 14) AS n_features
FROM (SELECT 'malware' AS dataset, malware FROM malware_rows
      UNION ALL SELECT 'tcp', malware FROM tcp_rows
      UNION ALL SELECT split, malware FROM three_way
      UNION ALL SELECT unnest(['malware', 'tcp', 'train', 'valid', 'test']), NULL)
GROUP BY dataset"""

TRAINING_BOUNDS = f"""
WITH {SPLIT_TABLES}
SELECT unnest({list(FLOW_COLUMNS)}) AS feature,
       unnest(lows) AS min_value, unnest(highs) AS max_value, n_train
FROM (SELECT [{", ".join(f"min({c})" for c in FLOW_COLUMNS)}] AS lows,
             [{", ".join(f"max({c})" for c in FLOW_COLUMNS)}] AS highs, count(*) AS n_train
      FROM two_way WHERE split = 'train')"""

SCALED_FLOWS = f"WITH {SPLIT_TABLES} SELECT * EXCLUDE (app) FROM two_way_scaled"
