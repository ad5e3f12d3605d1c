"""DuckDB reference queries that give the expected results of `ingest.queries` in tests."""

from __future__ import annotations

from thermotill.fields import FIELDS, HISTORY_LAYOUT, RECENT_LAYOUT
from thermotill.plans.sql import (
    ALL_FIELDS,
    MISSING_MARKERS_SQL,
    day,
    number,
    total,
    typed,
    whole,
)

_HISTORY_NAMES = {field: name for name, field in HISTORY_LAYOUT.items()}

# Every non-empty line of every file, split into cells. The header is record 0.
FILE_LINES = r"""
    SELECT file_id, (line_no - 1)::INTEGER AS record_no,
        [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
         FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT file_id,
                [line FOR line IN string_split_regex(
                    regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') IF line <> ''] AS lines
            FROM sales_files))"""

FILE_HEADERS = f"""
    SELECT file_id, name, max(place)::INTEGER AS place
    FROM (
        SELECT file_id, unnest(cells) AS name, generate_subscripts(cells, 1) AS place
        FROM ({FILE_LINES})
        WHERE record_no = 0)
    GROUP BY ALL"""

_COALESCED_FIELDS = ", ".join(
    f"""first(cells[place] ORDER BY priority, source_name)
        FILTER (field_name = '{field}' AND cells[place] <> '') AS {field}"""
    for field in FIELDS
)

LINES_WITH_FIELDS = f"""
    SELECT file_id, record_no, any_value(cells) AS all_cells, {_COALESCED_FIELDS}
    FROM ({FILE_LINES})
    JOIN ({FILE_HEADERS}) USING (file_id)
    LEFT JOIN column_aliases ON source_name = name
    WHERE record_no > 0
    GROUP BY file_id, record_no"""

ALIAS_MAPPED_LINES = (
    f"SELECT file_id, record_no, {ALL_FIELDS} FROM ({LINES_WITH_FIELDS})"
)

POSITIONAL_DRIFT_AUDIT = f"""
    WITH fields AS (
        SELECT unnest({list(FIELDS)}) AS field_name,
            unnest(range(1, 14))::INTEGER AS field_position),
    verdicts AS (
        SELECT file_id, unnest(range(1, 14)) AS field_position,
            unnest([nullif(all_cells[place], '') IS DISTINCT FROM [{ALL_FIELDS}][place]
                    FOR place IN range(1, 14)]) AS is_wrong
        FROM ({LINES_WITH_FIELDS}))
    SELECT field_name, fields.field_position, count(file_id) AS n_records,
        count(*) FILTER (is_wrong) AS n_wrong,
        count(DISTINCT file_id) FILTER (is_wrong) AS n_files_wrong
    FROM fields LEFT JOIN verdicts USING (field_position)
    GROUP BY ALL"""

SCHEMA_DRIFT_REPORT = f"""
    SELECT file_id, name AS column_name,
        if(place IS NULL, 'missing', if(wanted IS NULL, 'extra', 'moved')) AS drift,
        wanted::INTEGER AS expected_position, place AS actual_position
    FROM (
        SELECT file_id, unnest({list(HISTORY_LAYOUT)}) AS name, unnest(range(1, 14)) AS wanted
        FROM sales_files)
    FULL JOIN ({FILE_HEADERS}) USING (file_id, name)
    WHERE wanted IS DISTINCT FROM place"""

SCHEMA_CONFORMANCE = f"""
    WITH files AS (
        SELECT file_id, file_name,
            coalesce(list(DISTINCT coalesce(field_name, name)) FILTER (name IS NOT NULL), [])
                AS found
        FROM sales_files
        LEFT JOIN ({FILE_HEADERS}) USING (file_id)
        LEFT JOIN column_aliases ON source_name = name
        GROUP BY ALL),
    compared AS (
        SELECT file_id, file_name,
            list_sort([f FOR f IN {list(FIELDS)} IF NOT list_contains(found, f)]) AS absent,
            list_sort([f FOR f IN found IF NOT list_contains({list(FIELDS)}, f)]) AS strange
        FROM files)
    SELECT file_id, file_name, len(absent) = 0 AND len(strange) = 0 AS passes,
        coalesce(array_to_string(absent, ','), '') AS missing_fields,
        coalesce(array_to_string(strange, ','), '') AS unknown_columns
    FROM compared"""

HEADER_LAYOUTS = f"""
    SELECT coalesce(array_to_string(
            [if(regexp_full_match(name, '[^,"]+'), name, '"' || replace(name, '"', '""') || '"')
             FOR name IN cells],
            ','), '') AS header,
        count(*) AS n_files, min(file_id) AS first_file_id,
        min(landed_at)::DATE AS first_seen, max(landed_at)::DATE AS last_seen
    FROM sales_files
    LEFT JOIN (SELECT * FROM ({FILE_LINES}) WHERE record_no = 0) USING (file_id)
    GROUP BY ALL"""

QUARANTINE_BAD_SALES = f"""
    SELECT file_id, record_no, field_name, bad_value
    FROM ({ALIAS_MAPPED_LINES})
    UNPIVOT (bad_value FOR field_name IN (sale_date, units, unit_price, revenue))
    WHERE bad_value NOT IN ({MISSING_MARKERS_SQL}) AND CASE field_name
        WHEN 'sale_date' THEN {day("bad_value")} IS NULL
            AND regexp_full_match(bad_value, '(?s)....-..-..|../../....')
        WHEN 'units' THEN {whole("bad_value")} IS NULL
        ELSE {number("bad_value", "DOUBLE")} IS NULL END"""

_EXPORT_STATUS = f"""
    SELECT file_id, file_name,
        CASE WHEN row_number() OVER (
                PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) > 1 THEN 'superseded'
            WHEN missing_fields <> '' THEN 'rejected'
            ELSE 'loaded' END AS status
    FROM sales_files JOIN ({SCHEMA_CONFORMANCE}) USING (file_id, file_name)"""

_CLEANED_FIELDS = ", ".join(
    f"if({field} IN ({MISSING_MARKERS_SQL}), NULL, {field}) AS {field}"
    for field in FIELDS
)

STAGED_EXPORTS = typed(f"""
    SELECT DISTINCT file_name, {_CLEANED_FIELDS}
    FROM ({ALIAS_MAPPED_LINES})
    JOIN ({_EXPORT_STATUS}) USING (file_id)
    ANTI JOIN ({QUARANTINE_BAD_SALES}) USING (file_id, record_no)
    WHERE status = 'loaded'""")

EXPORT_ACCOUNTS = f"""
    WITH lines AS (
        SELECT file_id, count(*) AS n, count(*) FILTER (is_faulty) AS n_faulty
        FROM ({ALIAS_MAPPED_LINES})
        LEFT JOIN (
            SELECT DISTINCT file_id, record_no, true AS is_faulty FROM ({QUARANTINE_BAD_SALES}))
            USING (file_id, record_no)
        GROUP BY ALL),
    staged AS (
        SELECT file_name, 'loaded' AS status, count(*) AS n_kept, {total("revenue")} AS revenue
        FROM ({STAGED_EXPORTS})
        GROUP BY ALL)
    SELECT file_id, file_name, status, coalesce(n, 0) AS n_lines,
        if(status = 'loaded', coalesce(n_faulty, 0), 0) AS n_quarantined,
        coalesce(n - n_faulty - n_kept, 0) AS n_duplicates, coalesce(n_kept, 0) AS n_staged, revenue
    FROM ({_EXPORT_STATUS})
    LEFT JOIN lines USING (file_id)
    LEFT JOIN staged USING (file_name, status)"""

_PARTLY_RENAMED = ", ".join(
    name if name in ("idade", "genero") else f"{name} AS {field}"
    for name, field in RECENT_LAYOUT.items()
)

UNION_BY_NAME = f"""
    SELECT {", ".join(f"{name} AS {field}" for name, field in HISTORY_LAYOUT.items())}
    FROM sales_history
    UNION ALL BY NAME
    SELECT {_PARTLY_RENAMED} FROM sales_recent"""

_EXPORTED_CELLS = ", ".join(
    f"nullif({_HISTORY_NAMES[field]}, '') AS {name}"
    for name, field in RECENT_LAYOUT.items()
)

CSV_DRIFT_EXPORT = f"SELECT {_EXPORTED_CELLS} FROM sales_history"
