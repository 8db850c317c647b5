"""Employee sheets: fill blank cells down, split header and detail rows, normalise to 2NF / 3NF.

Input ``staff_rows``: rows of employee workbooks tagged ``(_file, _sheet, _row)``. A blank
cell means "same as the row above in this sheet". Fills never cross files or sheets.

Scale notes: the fill is a window per ``(_file, _sheet)``; a worksheet holds at most
1,048,576 rows (the workbook format's limit), so each window task is bounded however
many workbooks there are. Relations are de-duplicated with hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHEET_KEYS = ["_file", "_sheet"]
FILLED = ["Employee_ID", "Name", "City_code", "Home_city"]
OUTPUT_COLUMNS = ["Employee_ID", "Name", "Job_Code", "Job", "City_code", "Home_city"]

#: What a header row and a detail row say besides the employee's key.
EMPLOYEE, EMPLOYEE_JOB = ["Name", "City_code", "Home_city"], ["Job_Code", "Job"]

#: Relations of the second normal form: link, employee, job.
RELATIONS_2NF = {
    "link": ["Employee_ID", "Job_Code"],
    "employee": ["Employee_ID", "Name", "City_code", "Home_city"],
    "job": ["Job_Code", "Job"],
}
#: Third normal form moves the home city out of the employee relation.
RELATIONS_3NF = {
    "link": ["Employee_ID", "Job_Code"],
    "employee": ["Employee_ID", "Name", "City_code"],
    "job": ["Job_Code", "Job"],
    "city": ["City_code", "Home_city"],
}


def fill_down(rows: DataFrame, cols: list[str] = FILLED, order: str = "_row") -> DataFrame:
    """Replace each null in ``cols`` with the nearest earlier non-null value of the same sheet."""
    w = Window.partitionBy(*SHEET_KEYS).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def sheet_split(rows: DataFrame, key: str = "Employee_ID", header: list[str] = EMPLOYEE, detail: list[str] = EMPLOYEE_JOB) -> dict[str, DataFrame]:
    """Split any sheet whose key cell is only filled on the first row of its group.

    ``header`` has the rows that carry their own ``key``, as stored and not de-duplicated;
    ``detail`` every row, with the key filled down. Each has the columns named for it.
    """
    headers = rows.filter(F.col(key).isNotNull()).select("_file", "_row", key, *header)
    details = fill_down(rows, [key]).select("_file", "_row", key, *detail)
    return {"header": headers, "detail": details}


def labelled_union(parts: dict[str, DataFrame], label: str, columns: list[str]) -> DataFrame:
    """Stack frames by name under a label column; columns a frame lacks are null."""
    out = None
    for name, df in parts.items():
        # Take each missing column's type from the first frame that has it.
        sources = {c: next(p for p in parts.values() if c in p.columns) for c in columns}
        cols = [
            F.col(c) if c in df.columns else F.lit(None).cast(sources[c].schema[c].dataType).alias(c) for c in columns
        ]
        framed = df.select(F.lit(name).alias(label), *cols)
        out = framed if out is None else out.unionByName(framed)
    return out


def normalize(rows: DataFrame, relations: dict[str, list[str]]) -> dict[str, DataFrame]:
    """Fill, drop rows without an employee, then de-duplicate every relation exactly."""
    filled = fill_down(rows).filter(F.col("Employee_ID").isNotNull())
    return {name: filled.select(*cols).distinct() for name, cols in relations.items()}


def write_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each frame as its own table under ``root`` (replacing it) and read them back."""
    out = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        out[name] = df.sparkSession.read.parquet(f"{root}/{name}")
    return out


# ---------------------------------------------------------------------------------------
# Entry points: (spark, folder of input tables) -> result DataFrame
# ---------------------------------------------------------------------------------------


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    from fieldmill.session import read_table

    return read_table(spark, folder, "staff_rows")


def staff_fill_down(spark: SparkSession, folder: str) -> DataFrame:
    return fill_down(_rows(spark, folder))


def staff_sheet_split(spark: SparkSession, folder: str) -> DataFrame:
    from fieldmill.session import work_dir

    parts = write_tables(sheet_split(_rows(spark, folder)), work_dir(spark, "staff_split"))
    columns = ["_file", "_row", "Employee_ID", "Name", "City_code", "Home_city", "Job_Code", "Job"]
    return labelled_union(parts, "part", columns)


def _normalized(spark: SparkSession, folder: str, relations: dict[str, list[str]], name: str) -> DataFrame:
    from fieldmill.session import work_dir

    tables = write_tables(normalize(_rows(spark, folder), relations), work_dir(spark, name))
    return labelled_union(tables, "relation", OUTPUT_COLUMNS)


def staff_normalize_2nf(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder, RELATIONS_2NF, "staff_2nf")


def staff_normalize_3nf(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder, RELATIONS_3NF, "staff_3nf")


STAFF_SCHEMA = "Employee_ID string, Name string, Job_Code string, Job string, City_code int, Home_city string"


def read_staff_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every employee workbook under ``path``, tagged with file, sheet and row number."""
    from pyspark.sql.types import _parse_datatype_string

    from fieldmill.sources.workbook import workbook_scan

    return workbook_scan(spark, path, _parse_datatype_string(STAFF_SCHEMA))


#: Functional dependencies the normal forms rely on: determinant -> dependent columns.
DEPENDENCIES = {
    "Job_Code": ["Job"],
    "City_code": ["Home_city"],
    "Employee_ID": ["Name", "City_code"],
}


def dependency_violations(rows: DataFrame, dependencies: dict[str, list[str]] = DEPENDENCIES) -> DataFrame:
    """Determinant values that map to more than one value of their dependent columns after
    the fill (for example one job code spelled two ways), with the variants found (as JSON
    objects, sorted, joined by ' | ').

    These are the rows that make a normal-form relation hold more than one row per key.
    """
    filled = fill_down(rows).filter(F.col("Employee_ID").isNotNull())
    out = None
    for key, deps in dependencies.items():
        variant = F.to_json(F.struct(*[F.col(c) for c in deps]), {"ignoreNullFields": "false"})
        found = (
            filled.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count_distinct(variant).alias("variants"), F.array_join(F.array_sort(F.collect_set(variant)), " | ").alias("values"))
            .filter(F.col("variants") > 1)
            .select(F.lit(f"{key} -> {', '.join(deps)}").alias("dependency"), "key_value", "variants", "values")
        )
        out = found if out is None else out.unionByName(found)
    return out


def staff_dependency_violations(spark: SparkSession, folder: str) -> DataFrame:
    return dependency_violations(_rows(spark, folder))
