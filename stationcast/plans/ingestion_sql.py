"""DuckDB SQL equivalents of the ``ingestion`` plans."""

from stationcast.schemas import FEED_FIELDS, MEASUREMENTS

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_PARSED_LINES = f"""
    SELECT *, CASE WHEN line_text != '' AND regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM dump_lines"""
_HEADERS = f"SELECT file_name, [replace(lower(f), '.', '_') FOR f IN fields] AS names FROM ({_PARSED_LINES}) WHERE line_no = 1"
_RAW_FIELD_COLUMNS = ", ".join(
    f"CASE WHEN {field_expr} NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN {field_expr} END AS {name}"
    for name in FEED_FIELDS
    for field_expr in [f"fields[list_position(names, '{name}')]"]
)
_DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_HAS_INVALID_NUMBER = " OR ".join(
    f"NOT (regexp_full_match({c}, '{_DECIMAL_PATTERN}')"
    f" AND ({c} IS NULL OR coalesce(isfinite(try_cast({c} AS DOUBLE)), false)))"
    for c in MEASUREMENTS
)
_VALIDATED_LINES = f"""
    SELECT *, CASE
        WHEN names IS NULL THEN 'bad_header'
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN len(fields) != len(names) THEN 'field_count'
        WHEN {_HAS_INVALID_NUMBER} OR NOT regexp_full_match(last_updated_epoch, ' *[+-]?[0-9]+ *')
            OR last_updated_epoch IS NOT NULL AND try_cast(last_updated_epoch AS BIGINT) IS NULL THEN 'bad_number'
        END AS reason
    FROM (SELECT *, {_RAW_FIELD_COLUMNS} FROM ({_PARSED_LINES}) LEFT JOIN ({_HEADERS}) USING (file_name))
    WHERE line_no > 1 AND line_text != ''"""

LOADED_LINES = f"""
    SELECT line_id, file_name, {", ".join(f"try_cast({c} AS {data_type}) AS {c}" for c, data_type in FEED_FIELDS.items())}
    FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"""

QUARANTINED_LINES = f"SELECT line_id, file_name, line_no, line_text, reason FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"

HEADER_CHECK = f"""
    SELECT file_name,
        coalesce(array_to_string(list_sort([c FOR c IN expected IF NOT list_contains(found, c)]), ','), '')
            AS missing_columns,
        coalesce(array_to_string(list_sort([c FOR c IN found IF NOT list_contains(expected, c)]), ','), '')
            AS extra_columns,
        list_has_all(found, ['location_name', 'last_updated', 'last_updated_epoch']) AS usable,
        data_lines
    FROM (
        SELECT *, list_distinct(coalesce(names, [])) AS found, {list(FEED_FIELDS)} AS expected
        FROM (SELECT file_name, count(*) FILTER (line_no > 1 AND line_text != '') AS data_lines
            FROM dump_lines GROUP BY 1)
        LEFT JOIN ({_HEADERS}) USING (file_name))"""
