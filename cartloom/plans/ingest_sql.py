"""DuckDB reference queries for the jobs in `ingest`."""

from cartloom.sources.schemas import BASKET_SCHEMAS, REQUIRED_IDS, UNIQUE_IDS

_COLUMNS = [
    (table, position, field.name, field.dataType.simpleString())
    for table, schema in BASKET_SCHEMAS.items()
    for position, field in enumerate(schema, start=1)
]
_DECLARED = ", ".join(
    f"('{table}', {len(BASKET_SCHEMAS[table])}, {position}, '{dtype}', {name in REQUIRED_IDS[table]})"
    for table, position, name, dtype in _COLUMNS
)

# One row per field of each line with balanced quotes, checked by rejoining the fields and comparing with the raw line.
CSV_CELLS = r"""
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1) AS fields
    FROM csv_lines
), cells AS (
    SELECT * EXCLUDE (fields), len(fields) AS n_fields,
        unnest(fields) AS raw, generate_subscripts(fields, 1) AS field_no
    FROM split WHERE array_to_string(fields, ',') = line_text
), unquoted AS (
    SELECT *, CASE WHEN regexp_full_match(raw, '"(?:[^"]|"")*"') THEN replace(raw[2:-2], '""', '"') ELSE raw END AS txt
    FROM cells
)
SELECT *,
    CASE WHEN txt NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN txt END AS val,
    CASE WHEN regexp_full_match(txt, '-?[0-9]+') THEN try_cast(txt AS BIGINT) END AS whole,
    regexp_full_match(txt, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?') AS is_decimal
FROM unquoted
"""

LOADED_LINES = f"""
SELECT source_table, line_id, exported_at, list(val ORDER BY field_no) AS vals,
    count(*) - count(val) AS n_null_cells, sum(length(val)) FILTER (kind = 'string') AS n_text_chars
FROM ({CSV_CELLS})
JOIN (VALUES {_DECLARED}) declared (source_table, n_fields, field_no, kind, required)
    USING (source_table, n_fields, field_no)
WHERE line_no <> 1 AND line_text <> ''
GROUP BY source_table, line_id, exported_at
HAVING bool_and(CASE
    WHEN val IS NULL THEN NOT required
    WHEN kind = 'bigint' THEN whole IS NOT NULL
    WHEN kind = 'int' THEN try_cast(whole AS INTEGER) IS NOT NULL
    WHEN kind = 'double' THEN is_decimal AND coalesce(isfinite(try_cast(val AS DOUBLE)), false)
    ELSE true
END)
"""

LOAD_REPORT = f"""
WITH loaded AS (
    SELECT source_table, count(*) AS n_loaded, sum(n_null_cells) AS n_null_cells,
        count(DISTINCT vals[1]::BIGINT) AS n_ids, sum(n_text_chars) AS n_text_chars
    FROM ({LOADED_LINES}) GROUP BY ALL
), delivered AS (
    SELECT source_table, count(DISTINCT file_name) AS n_files, count(*) FILTER (line_no <> 1 AND line_text <> '') AS n
    FROM csv_lines GROUP BY ALL
)
SELECT source_table, coalesce(n_files, 0) AS n_files, coalesce(n_loaded, 0) AS n_loaded,
    coalesce(n, 0) - coalesce(n_loaded, 0) AS n_rejected, coalesce(n_null_cells, 0)::BIGINT AS n_null_cells,
    coalesce(n_ids, 0) AS n_ids, coalesce(n_text_chars, 0)::BIGINT AS n_text_chars
FROM (SELECT unnest({list(BASKET_SCHEMAS)}) AS source_table)
LEFT JOIN loaded USING (source_table) LEFT JOIN delivered USING (source_table)
"""

PARSED_PRODUCTS = f"""
SELECT line_id, vals IS NOT NULL AS accepted, vals[1]::BIGINT AS product_id, vals[2] AS product_name,
    vals[3]::BIGINT AS aisle_id, vals[4]::BIGINT AS department_id
FROM csv_lines l LEFT JOIN ({LOADED_LINES}) USING (line_id)
WHERE l.source_table = 'products' AND line_no <> 1 AND line_text <> ''
"""

INFERRED_COLUMN_TYPES = f"""
WITH every_cell AS MATERIALIZED ({CSV_CELLS})
SELECT h.file_name, h.field_no::INTEGER AS field_no, h.txt AS column_name,
    count(d.line_id) - count(d.val) AS n_missing, count(d.val) AS n_values,
    CASE
        WHEN count(d.val) = 0 THEN 'double'
        WHEN count(d.whole) = count(d.val) THEN 'bigint'
        WHEN count(*) FILTER (d.is_decimal) = count(d.val) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM (FROM every_cell WHERE line_id IN (SELECT min(line_id) FROM csv_lines WHERE line_no = 1 GROUP BY file_name)) h
LEFT JOIN (FROM every_cell WHERE line_no <> 1 AND line_text <> '') d USING (file_name, n_fields, field_no)
GROUP BY h.file_name, h.field_no, h.txt
"""

TABLE_INTEGRITY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count({" | ".join(ids)}) AS n_null_ids,
        CASE WHEN {table in UNIQUE_IDS} THEN count({ids[0]}) - count(DISTINCT {ids[0]}) ELSE 0 END AS n_repeated_ids
    FROM {table}"""
    for table, ids in REQUIRED_IDS.items()
)

_COLUMN_RANGES = " UNION ALL ".join(
    f"SELECT '{table}', '{name}', '{dtype}', min({value_expr})::BIGINT, max({value_expr})::BIGINT FROM {table}"
    for table, _, name, dtype in _COLUMNS
    if dtype != "string"
    for value_expr in ["NULL" if dtype == "double" else name]
)

NARROW_TYPES = f"""
SELECT table_name, column_name, min_value, max_value,
    CASE
        WHEN kind = 'double' THEN 'float'
        WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        ELSE 'bigint'
    END AS narrow_type
FROM ({_COLUMN_RANGES}) extremes (table_name, column_name, kind, min_value, max_value)
"""

_TEXT_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', '{name}', {name}, count(*) FROM {table} GROUP BY {name}"
    for table, _, name, dtype in _COLUMNS
    if dtype == "string"
)

CATEGORY_DICTIONARY = f"""
SELECT table_name, column_name,
    CASE WHEN category IS NULL THEN -1
        ELSE row_number() OVER (PARTITION BY table_name, column_name ORDER BY category NULLS LAST) - 1
    END::INTEGER AS code,
    category, n_rows
FROM ({_TEXT_COUNTS}) counts (table_name, column_name, category, n_rows)
QUALIFY count(*) OVER (PARTITION BY table_name, column_name) < 10
"""

_COLUMN_SIZES = " UNION ALL ".join(
    f"SELECT '{table}', '{name}', count(*), coalesce(sum({size_expr}), 0) FROM {table}"
    for table, _, name, dtype in _COLUMNS
    for size_expr in [f"strlen({name})" if dtype == "string" else 8]
)

FOOTPRINT_REPORT = f"""
WITH tables AS (
    SELECT table_name, max(n) AS n, sum(size) AS size, sum(CASE
        WHEN dictionary_size IS NOT NULL THEN n + dictionary_size
        WHEN narrow_type = 'tinyint' THEN n
        WHEN narrow_type = 'smallint' THEN 2 * n
        WHEN narrow_type IN ('int', 'float') THEN 4 * n
        ELSE size
    END) AS compact_size
    FROM ({_COLUMN_SIZES}) sizes (table_name, column_name, n, size)
    LEFT JOIN ({NARROW_TYPES}) USING (table_name, column_name)
    LEFT JOIN (
        SELECT table_name, column_name, coalesce(sum(strlen(category)), 0) AS dictionary_size
        FROM ({CATEGORY_DICTIONARY}) GROUP BY ALL
    ) USING (table_name, column_name)
    GROUP BY table_name
)
SELECT coalesce(table_name, 'total') AS table_name, sum(n)::BIGINT AS n_rows, sum(size)::BIGINT AS bytes_before,
    sum(compact_size)::BIGINT AS bytes_after, 100 * sum(size - compact_size) / nullif(sum(size), 0) AS pct_saved
FROM tables GROUP BY ROLLUP (tables.table_name)
"""


def value_profile(string_template: str = "{0}") -> str:
    """Build a query that profiles every input column, applying the SQL in `string_template` to string columns."""
    templates = {
        "string": string_template,
        "double": "CASE WHEN NOT isnan({0}) THEN {0} END",
    }
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows,
            count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
            avg({"length(x)" if field.dataType.typeName() == "string" else "x"}) AS mean_value
        FROM (SELECT {templates.get(field.dataType.typeName(), "{0}").format(field.name)} AS x FROM {table})"""
        for table, schema in BASKET_SCHEMAS.items()
        for field in schema
    )


VALUE_PROFILE = value_profile()
