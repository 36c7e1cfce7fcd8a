"""DuckDB reference queries for the archive reports, written for clarity on small tables."""

from flowlens.schema import (
    ADDRESS_COLUMNS,
    FLOAT_COLUMNS,
    FLOW_COLUMNS,
    MEASURE_COLUMNS,
)

MALWARE = "starts_with(source_file, 'M')::INTEGER"
APP = """replace(replace(replace(replace(
    source_file, 'Malware/', ''), 'Benign/', ''), '_TCP.csv', ''), '_UDP.csv', '')"""
IN_ALL_FILES = "regexp_full_match(source_file, '[^/.][^/]*/[^/.][^/]*[.]csv')"
IN_TCP_FILES = f"{IN_ALL_FILES} AND ends_with(source_file, '_TCP.csv')"
FLOW_LIST = ", ".join(FLOW_COLUMNS)
MEASURE_LIST = ", ".join(MEASURE_COLUMNS)

_OCTET = "([0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
_FINITE = ", ".join(
    f"if(isfinite({c}::DOUBLE), {c}::DOUBLE, NULL) AS {c}" for c in MEASURE_COLUMNS
)

# Shared CTEs: `addresses` holds each valid address, `numeric` holds each flow with invalid values
# set to null, and `malware_rows` and `tcp_rows` are the two feature tables.
FEATURE_TABLES = f"""
address_parts AS (
    SELECT text, regexp_replace(text, '%[^%/]+$', '') AS bare,
           regexp_extract(bare, '(^|:)({_OCTET}([.]{_OCTET}){{3}})$', 2) AS dotted,
           [printf('%02x', try_cast(o AS INTEGER)) FOR o IN split(dotted, '.')] AS octets,
           array_to_string(octets, '') AS low,
           if(dotted = '', bare, bare[:-length(dotted) - 1] || low[:4] || ':' || low[5:]) AS plain,
           [if(half = '', [], split(half, ':')) FOR half IN split(plain, '::')] AS halves,
           len(flatten(halves)) AS n_groups,
           list_concat(halves[1], ['0' FOR i IN range(8 - n_groups)], halves[2]) AS eight
    FROM (SELECT address_a AS text FROM flows UNION SELECT address_b FROM flows)),
address_digits AS (
    SELECT text, 4 AS version, lpad(low, 32, '0') AS hex
    FROM address_parts WHERE text = dotted AND text <> ''
    UNION ALL
    SELECT text, 6, lower(array_to_string([lpad(g, 4, '0') FOR g IN eight], ''))
    FROM address_parts
    WHERE (len(halves) = 1 AND n_groups = 8 OR len(halves) = 2 AND n_groups < 8)
      AND len([g FOR g IN flatten(halves) IF NOT regexp_full_match(g, '[0-9a-fA-F]{{1,4}}')]) = 0),
addresses AS (
    SELECT *, (('0x' || hex[:16])::UBIGINT::UHUGEINT * 18446744073709551616::UHUGEINT
               + ('0x' || hex[17:])::UBIGINT::UHUGEINT)::VARCHAR::DOUBLE AS number
    FROM address_digits),
numeric AS (
    SELECT flow_id, source_file, row_no, a.number AS address_a, b.number AS address_b,
           {_FINITE}, {MALWARE} AS malware, {APP} AS app,
           row_number() OVER (PARTITION BY source_file ORDER BY row_no, flow_id) = 1 AS is_first
    FROM flows
    LEFT JOIN addresses a ON address_a = a.text
    LEFT JOIN addresses b ON address_b = b.text),
malware_rows AS (
    SELECT *, row_number() OVER (ORDER BY source_file, row_no, flow_id) - 1 AS row_id FROM numeric
    WHERE {IN_ALL_FILES} AND NOT is_first AND {" AND ".join(f"{c} IS NOT NULL" for c in FLOAT_COLUMNS)}),
tcp_rows AS (
    SELECT * EXCLUDE (row_id) FROM malware_rows
    WHERE {IN_TCP_FILES} AND address_a IS NOT NULL AND address_b IS NOT NULL)"""

PATH_LABELS = (
    f"SELECT flow_id, source_file, {MALWARE} AS malware, {APP} AS app FROM flows"
)

FLOWS_WITHOUT_FIRST_ROWS = """
SELECT * FROM flows
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_no, flow_id) > 1"""

ROW_IDS = """
SELECT flow_id, source_file, row_no,
       row_number() OVER (ORDER BY source_file, row_no, flow_id) - 1 AS row_id
FROM flows"""

ENCODED_ADDRESSES = f"""
WITH {FEATURE_TABLES}
SELECT flow_id, a.version AS version_a, a.hex AS hex_a, a.number AS number_a,
       b.version AS version_b, b.hex AS hex_b, b.number AS number_b
FROM flows
LEFT JOIN addresses a ON address_a = a.text
LEFT JOIN addresses b ON address_b = b.text"""

MALWARE_FEATURES = f"""
WITH {FEATURE_TABLES} SELECT flow_id, {MEASURE_LIST}, malware FROM malware_rows"""

TCP_FEATURES = (
    f"WITH {FEATURE_TABLES} SELECT flow_id, {FLOW_LIST}, malware, app FROM tcp_rows"
)


def _dropped_rows_sql(
    table_name: str, file_filter: str, features: tuple[str, ...]
) -> str:
    null_checks = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in features)
    return f"""
    SELECT '{table_name}' AS feature_table, *, CASE WHEN is_first THEN NULL {null_checks} END AS bad_column
    FROM numeric WHERE {file_filter}"""


UNUSABLE_FLOWS = f"""
WITH {FEATURE_TABLES}
SELECT feature_table, flow_id, source_file,
       CASE WHEN is_first THEN 'first_row' WHEN bad_column IN {ADDRESS_COLUMNS} THEN 'address'
            ELSE 'measure' END AS reason,
       bad_column
FROM ({_dropped_rows_sql("malware", IN_ALL_FILES, MEASURE_COLUMNS)}
      UNION ALL {_dropped_rows_sql("tcp", IN_TCP_FILES, FLOW_COLUMNS)})
WHERE is_first OR bad_column IS NOT NULL"""

ARCHIVED_AND_NEW_FLOWS = f"""
SELECT origin, flow_id, source_file, row_no, report_id, conversation_id, sensor, protocol,
       seen_at, received_at, {FLOW_LIST}
FROM (SELECT 'flows' AS origin, * FROM flows
      UNION ALL BY NAME SELECT 'sensor_flows' AS origin, * FROM sensor_flows)"""

SPOT_CHECK_ROWS = f"""
WITH {FEATURE_TABLES}
SELECT ordinal, m.row_id, flow_id, {MEASURE_LIST}, malware
FROM malware_rows m
JOIN (VALUES (1, 40), (2, 86), (3, 297), (4, 135), (5, 73)) asked(ordinal, place)
  ON row_id = place"""

HEAD_AND_TAIL = f"""
WITH {FEATURE_TABLES}
SELECT side, row_id, flow_id, {MEASURE_LIST}, malware
FROM ((SELECT 'head' AS side, * FROM malware_rows ORDER BY row_id LIMIT 5)
      UNION ALL (SELECT 'tail', * FROM malware_rows ORDER BY row_id DESC LIMIT 5))"""

BINARY_VERDICTS = """
SELECT review_id, conversation_id, CASE WHEN verdict = 0 THEN 0 ELSE 1 END AS malware
FROM flow_reviews"""
