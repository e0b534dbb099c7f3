"""Reference SQL for the upload jobs."""

from shelfmark.queries.shared_sql import (
    FIELDS,
    accepted,
    parse_date,
    parse_integer,
    with_validation,
    select_latest,
    parse_submitted_date,
)
from shelfmark.schemas import BOOK_FIELDS

_RECORD_PATTERN = r"""'(?:"[^"]*"|[^"\r\n]|\r[^\n])+'"""
_CELL_PATTERN = """'("(?:[^"]|"")*"|[^,]*),'"""

_PARSED = f"""
lines AS (
    SELECT file_id, uploaded_at, (generate_subscripts(found, 1) - 1)::INT AS record_no, unnest(found) AS line
    FROM (SELECT *, regexp_extract_all(regexp_replace(csv_text, '^\\x{{FEFF}}', ''), {_RECORD_PATTERN}) AS found
          FROM upload_files)
),
split AS (
    SELECT file_id, uploaded_at, record_no, list_transform(regexp_extract_all(line || ',', {_CELL_PATTERN}, 1),
           lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM lines
),
headers AS (SELECT file_id, cells AS header FROM split WHERE record_no = 0),
records AS (
    SELECT file_id, uploaded_at, record_no, len(cells) = len(header) AS well_formed,
           {", ".join(f"nullif(cells[list_position(header, '{field}')], '') AS {field}" for field in BOOK_FIELDS)}
    FROM split JOIN headers USING (file_id) WHERE record_no > 0
),
files AS (
    SELECT file_id, header, coalesce(counted, 0) AS record_count,
           list_filter({list(BOOK_FIELDS)}, lambda f: NOT list_contains(coalesce(header, []), f)) AS missing,
           CASE WHEN csv_text IS NULL THEN 'no_file' WHEN len(missing) > 0 THEN 'missing_columns'
                WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM upload_files LEFT JOIN headers USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS counted FROM records GROUP BY ALL) USING (file_id)
)
"""

RECORDS = (
    f"WITH {_PARSED} SELECT file_id, record_no, well_formed, {FIELDS} FROM records"
)

HEADER_CHECKS = f"""
WITH {_PARSED}
SELECT file_id, status, coalesce(array_to_string(missing, ','), '') AS missing_columns, record_count FROM files
"""

INFERRED_TYPES = f"""
WITH {_PARSED},
cells AS (SELECT file_id, record_no, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS cell FROM split),
columns AS (
    SELECT file_id, column_no, count(*) AS counted, CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(length(cell) = 10 AND {parse_date("cell")} IS NOT NULL) THEN 'date'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean' END AS fitting
    FROM cells WHERE record_no > 0 AND cell != '' GROUP BY ALL
)
SELECT file_id, column_no, cell AS column_name, coalesce(counted, 0) AS value_count,
       coalesce(fitting, 'string') AS inferred_type
FROM cells LEFT JOIN columns USING (file_id, column_no) WHERE record_no = 0
"""

APPEND_OUTCOMES = f"""
WITH {_PARSED},
flaws AS (
    SELECT file_id, NOT bool_and(well_formed) AS malformed,
           bool_or(book_id IS NOT NULL AND {parse_integer("book_id", "BIGINT")} IS NULL
                   OR publication_year IS NOT NULL AND {parse_integer("publication_year", "INT")} IS NULL
                   OR submission_date IS NOT NULL AND {parse_submitted_date("submission_date")} IS NULL) AS mistyped
    FROM records GROUP BY ALL
)
SELECT file_id,
       CASE WHEN record_count = 0 THEN 'empty' WHEN len(header) + len(missing) > 10 THEN 'extra_column'
            WHEN len(missing) > 0 THEN 'missing_column' WHEN malformed THEN 'bad_record'
            WHEN mistyped THEN 'wrong_type' ELSE 'appended' END AS outcome,
       if(outcome = 'appended', record_count, 0) AS rows_appended
FROM files LEFT JOIN flaws USING (file_id)
"""

GOLD_FROM_UPLOADS = f"""
WITH {_PARSED},
loaded AS (SELECT records.* FROM records JOIN files USING (file_id) WHERE well_formed AND status = 'ok'),
judged AS ({with_validation("loaded")}),
bronze AS ({accepted("judged")}),
silver AS ({select_latest("bronze", "isbn", "uploaded_at", "file_id", "record_no")})
SELECT category, language, count(*) AS number_of_books,
       (SELECT count(*) FROM bronze) AS bronze_count, (SELECT count(*) FROM silver) AS silver_count
FROM silver GROUP BY category, language
"""
