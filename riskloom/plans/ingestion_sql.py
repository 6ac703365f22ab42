"""DuckDB SQL reference queries for the ingestion jobs."""

from riskloom.plans.common_sql import parse_decimal, merged, names
from riskloom.schema import EXPECTED_NUMERIC_COLUMNS
from riskloom.sources.uploads import SCHEMAS

_COLUMN_LAYOUT = ", ".join(
    f"('{kind}', {position}, '{field.name}', '{field.dataType.simpleString()}', {len(schema)})"
    for kind, schema in SCHEMAS.items()
    for position, field in enumerate(schema, 1)
)

UPLOAD_FIELDS = f"""
WITH layout(file_kind, place, column_name, kind, width) AS (VALUES {_COLUMN_LAYOUT}),
cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS parts
    FROM upload_lines WHERE line_text != ''),
records AS (
    SELECT *, array_to_string(parts, ',') = line_text AS closed FROM cut
    WHERE parts[1] NOT IN ('transactionid', '"transactionid"')),
fields AS (
    SELECT line_id, file_kind, column_name, kind,
        CASE WHEN starts_with(part, '"') THEN replace(part[2:-2], '""', '"') ELSE part END AS field,
        field IN ('', 'nan') AS missing, {parse_decimal("field")} AS x
    FROM (SELECT line_id, file_kind, len(parts) AS width, unnest(parts) AS part,
              generate_subscripts(parts, 1) AS place FROM records WHERE closed)
    JOIN layout USING (file_kind, place, width)),
facts AS (
    SELECT line_id,
        max(try_cast(field AS BIGINT)) FILTER (
            column_name = 'transactionid' AND regexp_full_match(field, ' *[+-]?[0-9]+ *')) AS transactionid,
        bool_or(kind != 'string' AND NOT missing AND (x IS NULL OR kind != 'double' AND (
            x != floor(x) OR abs(x) >= pow(2, IF(kind = 'int', 31, 63))))) AS bad_number,
        max(try_cast(x AS INT)) FILTER (column_name = 'isfraud') AS isfraud,
        max(x) FILTER (column_name = 'transactionamt') AS transactionamt,
        max(x) FILTER (column_name = 'id_01') AS id_01,
        max(field) FILTER (column_name = 'deviceinfo' AND NOT missing) AS deviceinfo,
        count_if(missing)::INT AS n_missing
    FROM fields GROUP BY line_id),
judged AS (
    SELECT records.line_id, file_kind, delivered_at, facts.* EXCLUDE (line_id),
        CASE WHEN facts.line_id IS NULL THEN 'field_count' WHEN transactionid IS NULL THEN 'bad_id'
             WHEN bad_number THEN 'bad_number' ELSE 'ok' END AS verdict
    FROM records LEFT JOIN facts ON records.line_id = facts.line_id)
"""

UPLOAD_RECEIPTS = f"""{UPLOAD_FIELDS}
SELECT line_id, judged.file_kind, judged.verdict, ok.transactionid, ok.transactionamt, ok.deviceinfo, ok.n_missing
FROM judged LEFT JOIN (SELECT * FROM judged WHERE verdict = 'ok') ok USING (line_id)
"""

NUMERIC_TYPE_AUDIT = f"""{UPLOAD_FIELDS}
SELECT column_name, count(*) FILTER (missing) AS n_missing, count(x) AS n_numeric,
    count(*) FILTER (NOT missing AND x IS NULL) AS n_bad,
    min(field) FILTER (NOT missing AND x IS NULL) AS example_bad, IF(n_bad > 0, 'WARNING', 'PASS') AS outcome
FROM (SELECT unnest({names(EXPECTED_NUMERIC_COLUMNS)}) AS column_name) LEFT JOIN fields USING (column_name)
GROUP BY column_name
"""

MERGED_TRAINING_TABLE = f"SELECT * FROM {merged('train')}"
