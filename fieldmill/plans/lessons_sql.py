"""Reference SQL (DuckDB dialect) for the lesson-plan sheets, over a view named like the table."""

SUBJECT_SHEET_LOAD_SQL = r"""
WITH t AS (SELECT *, last_value(Subject_Code IGNORE NULLS) OVER (PARTITION BY _file, _sheet ORDER BY _row) AS code,
                  regexp_replace(Starts, '^\s+|\s+$', '', 'g') AS s FROM subject_rows)
SELECT 'header' AS part, _file, _row, Subject_Code, Subject, Teacher, NULL AS Class, NULL AS Room, CAST(NULL AS TIMESTAMP) AS starts_at, NULL AS Hours
FROM t WHERE Subject_Code IS NOT NULL
UNION ALL
SELECT 'detail', _file, _row, code, NULL, NULL, Class, Room,
       CASE WHEN regexp_full_match(s, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d') THEN try_strptime(s, '%m-%d-%Y %H:%M:%S') END, Hours
FROM t
UNION ALL
SELECT DISTINCT 'subject', NULL, NULL, Subject_Code, Subject, NULL, NULL, NULL, NULL, NULL FROM t WHERE Subject_Code IS NOT NULL
"""
