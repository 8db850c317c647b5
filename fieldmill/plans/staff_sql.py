"""Reference SQL (DuckDB dialect) for the staff sheet jobs, over a view ``staff_rows``."""

_FILLED = """f AS (
    SELECT _file, _sheet, _row,
           last_value(Employee_ID IGNORE NULLS) OVER w AS Employee_ID,
           last_value(Name IGNORE NULLS) OVER w AS Name,
           Job_Code, Job,
           last_value(City_code IGNORE NULLS) OVER w AS City_code,
           last_value(Home_city IGNORE NULLS) OVER w AS Home_city
    FROM staff_rows
    WINDOW w AS (PARTITION BY _file, _sheet ORDER BY _row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  )"""

STAFF_FILL_DOWN_SQL = f"""
WITH {_FILLED}
SELECT _file, _sheet, _row, Employee_ID, Name, Job_Code, Job, City_code, Home_city FROM f
"""

STAFF_SHEET_SPLIT_SQL = f"""
WITH {_FILLED}
SELECT 'header' AS part, _file, _row, Employee_ID, Name, City_code, Home_city, NULL::VARCHAR AS Job_Code, NULL::VARCHAR AS Job
FROM staff_rows WHERE Employee_ID IS NOT NULL
UNION ALL
SELECT 'detail', _file, _row, Employee_ID, NULL, NULL, NULL, Job_Code, Job FROM f
"""

STAFF_NORMALIZE_2NF_SQL = f"""
WITH {_FILLED}, g AS (SELECT * FROM f WHERE Employee_ID IS NOT NULL)
SELECT DISTINCT 'link' AS relation, Employee_ID, NULL::VARCHAR AS Name, Job_Code, NULL::VARCHAR AS Job,
       NULL::INTEGER AS City_code, NULL::VARCHAR AS Home_city FROM g
UNION ALL SELECT DISTINCT 'employee', Employee_ID, Name, NULL, NULL, City_code, Home_city FROM g
UNION ALL SELECT DISTINCT 'job', NULL, NULL, Job_Code, Job, NULL, NULL FROM g
"""

STAFF_NORMALIZE_3NF_SQL = f"""
WITH {_FILLED}, g AS (SELECT * FROM f WHERE Employee_ID IS NOT NULL)
SELECT DISTINCT 'link' AS relation, Employee_ID, NULL::VARCHAR AS Name, Job_Code, NULL::VARCHAR AS Job,
       NULL::INTEGER AS City_code, NULL::VARCHAR AS Home_city FROM g
UNION ALL SELECT DISTINCT 'employee', Employee_ID, Name, NULL, NULL, City_code, NULL FROM g
UNION ALL SELECT DISTINCT 'job', NULL, NULL, Job_Code, Job, NULL, NULL FROM g
UNION ALL SELECT DISTINCT 'city', NULL, NULL, NULL, NULL, City_code, Home_city FROM g
"""

STAFF_DEPENDENCY_VIOLATIONS_SQL = f"""
WITH {_FILLED}, g AS (SELECT * FROM f WHERE Employee_ID IS NOT NULL),
  v AS (
    SELECT 'Job_Code -> Job' AS dependency, Job_Code AS key_value, to_json({{'Job': Job}}) AS val FROM g
    WHERE Job_Code IS NOT NULL
    UNION ALL
    SELECT 'City_code -> Home_city', CAST(City_code AS VARCHAR), to_json({{'Home_city': Home_city}}) FROM g
    WHERE City_code IS NOT NULL
    UNION ALL
    SELECT 'Employee_ID -> Name, City_code', Employee_ID, to_json({{'Name': Name, 'City_code': City_code}}) FROM g
  )
SELECT dependency, key_value, count(DISTINCT val) AS variants, array_to_string(list_sort(list(DISTINCT val)), ' | ') AS "values"
FROM v GROUP BY ALL HAVING count(DISTINCT val) > 1
"""
