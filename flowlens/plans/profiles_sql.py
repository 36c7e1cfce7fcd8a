"""Archive profiling queries in DuckDB SQL, written for readability on small tables."""

from flowlens.plans.archive_sql import (
    APP,
    FEATURE_TABLES,
    FLOW_LIST,
    IN_ALL_FILES,
    IN_TCP_FILES,
    MALWARE,
)
from flowlens.schema import FLOW_COLUMNS

_COLUMNS = [*FLOW_COLUMNS, "malware"]

# Shared CTEs: `cells` unpivots the TCP flows and drops nulls, `pairs` computes pairwise column
# correlations, and `collinear` selects the highly correlated feature pairs.
PROFILE_TABLES = f"""
names AS (SELECT unnest({_COLUMNS}) AS feature, unnest(range({len(_COLUMNS)})) AS place),
cells AS (
    SELECT *
    FROM (SELECT flow_id, unnest({_COLUMNS}) AS feature, unnest([{FLOW_LIST}, malware]) AS v
          FROM numeric WHERE {IN_TCP_FILES} AND NOT is_first)
    WHERE v IS NOT NULL),
pairs AS (
    SELECT x.feature AS column_x, y.feature AS column_y, count(*) AS n_rows,
           if(min(x.v) < max(x.v) AND min(y.v) < max(y.v), corr(x.v, y.v), NULL) AS r
    FROM cells x JOIN cells y USING (flow_id) GROUP BY ALL),
collinear AS (
    SELECT column_x AS later_feature, column_y AS earlier_feature, abs(r) AS abs_r, y.place
    FROM pairs JOIN names x ON column_x = x.feature JOIN names y ON column_y = y.feature
    WHERE y.place < x.place AND column_x <> 'malware' AND abs(r) >= 0.9)"""

FILE_PROFILE = f"""
SELECT source_file, {MALWARE} AS malware, {APP} AS app, count(flow_id) AS n_rows,
       greatest(count(flow_id) - 1, 0) AS n_kept, 15 AS n_columns
FROM (SELECT source_file, flow_id FROM flows UNION ALL SELECT source_file, NULL FROM capture_files)
WHERE {IN_ALL_FILES} GROUP BY source_file"""

CLASS_CATALOG = f"""
WITH {FEATURE_TABLES}
SELECT app, (row_number() OVER (ORDER BY app) - 1)::INTEGER AS class_index,
       count(DISTINCT source_file) AS n_files
FROM tcp_rows GROUP BY app"""

CLASS_COUNTS = f"""
WITH {FEATURE_TABLES}
SELECT task, label, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY task) AS share
FROM (SELECT 'malware' AS task, malware::VARCHAR AS label FROM malware_rows
      UNION ALL SELECT 'tcp_malware', malware::VARCHAR FROM tcp_rows
      UNION ALL SELECT 'app', app FROM tcp_rows)
GROUP BY task, label"""

FEATURE_SUMMARIES = f"""
WITH {FEATURE_TABLES}, {PROFILE_TABLES}
SELECT feature, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max_value
FROM names LEFT JOIN cells USING (feature) WHERE feature <> 'malware' GROUP BY feature"""

FEATURE_HISTOGRAMS = f"""
WITH {FEATURE_TABLES}, {PROFILE_TABLES},
ranges AS (
    SELECT feature, if(min(v) = max(v), 0.5, 0)::DOUBLE AS pad,
           min(v) - pad AS lo, max(v) + pad AS hi
    FROM cells WHERE feature <> 'malware' GROUP BY feature),
bins AS (
    SELECT feature, bin::INTEGER AS bin, lo + bin * ((hi - lo) / 15) AS lower_edge,
           if(bin = 14, hi, lo + (bin + 1) * ((hi - lo) / 15)) AS upper_edge
    FROM (SELECT *, unnest(range(15)) AS bin FROM ranges))
SELECT b.feature, bin, lower_edge, upper_edge, count(v) AS n_values
FROM bins b
LEFT JOIN cells c ON b.feature = c.feature AND v >= lower_edge AND (v < upper_edge OR bin = 14)
GROUP BY ALL"""

CORRELATIONS = f"""
WITH {FEATURE_TABLES}, {PROFILE_TABLES}
SELECT column_x, column_y, coalesce(n_rows, 0) AS n_rows, r
FROM (SELECT feature AS column_x, unnest({_COLUMNS}) AS column_y FROM names)
LEFT JOIN pairs USING (column_x, column_y)"""

COLLINEAR_PAIRS = f"""
WITH {FEATURE_TABLES}, {PROFILE_TABLES}
SELECT later_feature, earlier_feature, abs_r FROM collinear"""

KEPT_FEATURES = f"""
WITH {FEATURE_TABLES}, {PROFILE_TABLES}
SELECT feature, count(earlier_feature) = 0 AS kept, arg_min(earlier_feature, c.place) AS dropped_by
FROM names LEFT JOIN collinear c ON feature = later_feature
WHERE feature <> 'malware' GROUP BY feature"""
