"""Loan repayment scenarios: cumulative totals, chart data, comparisons and message digests.

Input ``loan_schedules``: one row per payment of a repayment plan, keyed by
``(loan_id, scenario, payment_no)``; rows equal in that key are copies of one payment.
``scenario`` is ``General`` or a fixed monthly payment in thousands (``120``, ``150`` ...).

Scale notes: every computation is per loan or per plan, and a plan is bounded by its
term (a 30-year monthly plan has 360 payments), so windows partitioned by plan are
bounded. Rows are shuffled once by ``loan_id`` where several per-loan steps follow, and
that partitioning serves the de-duplication, the per-plan windows and the per-loan
aggregations alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmill.operators.digest import TextColumn, grid_table, markdown_table
from fieldmill.functions.text import truncate_text

PLAN_KEYS = ["loan_id", "scenario"]
PAYMENT_KEYS = ["loan_id", "scenario", "payment_no"]
AMOUNTS = ["payment_amount", "principal_payment", "interest_payment", "debt_balance"]
GENERAL = "General"
MONEY = "decimal(18,2)"
#: Longest message body the digest keeps (the messenger's message size limit).
MESSAGE_LIMIT = 3959
FIRST_PAYMENTS = 20

TOTALS_COLUMNS = [*PAYMENT_KEYS, "payment_date", *AMOUNTS, "interest", "debt"]


def unique_payments(schedules: DataFrame, by_loan: bool = False) -> DataFrame:
    """One row per payment; copies of a payment collapse to one.

    ``by_loan`` shuffles by ``loan_id`` first so later per-loan steps reuse the partitioning.
    """
    df = schedules.repartition("loan_id") if by_loan else schedules
    return df.dropDuplicates(PAYMENT_KEYS)


def scenario_totals(schedules: DataFrame, by_loan: bool = False) -> DataFrame:
    """Every payment plus cumulative ``interest`` and ``debt`` (principal repaid so far).

    Null amounts are skipped; a running sum with no non-null term is null. Sums are exact
    decimals.
    """
    w = Window.partitionBy(*PLAN_KEYS).orderBy("payment_no").rowsBetween(Window.unboundedPreceding, 0)
    df = unique_payments(schedules, by_loan)
    return df.select(
        *PAYMENT_KEYS,
        "payment_date",
        *AMOUNTS,
        F.sum("interest_payment").over(w).cast(MONEY).alias("interest"),
        F.sum("principal_payment").over(w).cast(MONEY).alias("debt"),
    )


#: The five plans of the repayment chart, in chart order.
CHART_PLANS = ["general", "s1", "s2", "s3", "s4"]


def chart_points(schedules: DataFrame) -> DataFrame:
    """Cumulative interest and debt per loan, chart plan and payment number (long form).

    Plans are ``general`` and ``s1``, ``s2`` and so on: the other scenarios ordered by their numeric
    value. The numbering is a window per loan, so it shuffles by loan only.
    """
    totals = scenario_totals(schedules, by_loan=True)
    others = F.when(F.col("scenario") != GENERAL, F.col("scenario").try_cast("double"))
    rank = F.dense_rank().over(Window.partitionBy("loan_id").orderBy(F.asc_nulls_last(others)))
    labelled = totals.withColumn(
        "plan", F.when(F.col("scenario") == GENERAL, F.lit("general")).otherwise(F.concat(F.lit("s"), rank.cast("string")))
    )
    return labelled


def scenario_chart(schedules: DataFrame) -> DataFrame:
    """Cumulative interest and debt of the five plans side by side per loan and payment number.

    A plan that has ended has nulls.
    """
    aggs = []
    for plan in CHART_PLANS:
        here = F.col("plan") == plan
        aggs.append(F.max(F.when(here, F.col("interest"))).alias(f"interest_{plan}"))
        aggs.append(F.max(F.when(here, F.col("debt"))).alias(f"debt_{plan}"))
    return chart_points(schedules).filter(F.col("plan").isin(*CHART_PLANS)).groupBy("loan_id", "payment_no").agg(*aggs)


def scenario_chart_long(schedules: DataFrame) -> DataFrame:
    """The chart table with one row per loan, plan and payment number: the shape plotting
    tools want for one series per plan. A plan that has ended has no rows."""
    return chart_points(schedules).select("loan_id", "plan", "scenario", "payment_no", "interest", "debt")


def first_payments(schedules: DataFrame, n: int = FIRST_PAYMENTS) -> DataFrame:
    """The first ``n`` payments of every plan, with the date as a date and no balance column."""
    w = Window.partitionBy(*PLAN_KEYS).orderBy("payment_no")
    df = unique_payments(schedules).withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= n)
    return df.select(
        *PAYMENT_KEYS, F.to_date("payment_date").alias("payment_date"), "payment_amount", "principal_payment",
        "interest_payment",
    )


def _money_text(c: str) -> Column:
    return F.col(c).cast(MONEY).cast("string")


def grid_digest(schedules: DataFrame) -> DataFrame:
    """Per plan, its first 20 payments as a bordered grid with a row index, wrapped in <pre>."""
    first = first_payments(schedules)
    columns = [
        TextColumn("payment_no", F.col("payment_no").cast("string"), numeric=True),
        TextColumn("payment_date", F.date_format("payment_date", "yyyy-MM-dd")),
        *[TextColumn(c, _money_text(c), numeric=True) for c in ["payment_amount", "principal_payment", "interest_payment"]],
    ]
    table = grid_table(first, PLAN_KEYS, ["payment_no"], columns, index=True)
    return table.select(*PLAN_KEYS, F.concat(F.lit("<pre>"), F.col("table"), F.lit("</pre>")).alias("message"))


def markdown_digest(schedules: DataFrame, limit: int = MESSAGE_LIMIT) -> DataFrame:
    """Per plan, its schedule as a Markdown table cut to ``limit`` characters, fenced as code."""
    columns = [
        TextColumn("payment_no", F.col("payment_no").cast("string"), numeric=True),
        TextColumn("payment_date", F.date_format("payment_date", "yyyy-MM-dd")),
        *[TextColumn(c, _money_text(c), numeric=True) for c in AMOUNTS],
    ]
    table = markdown_table(unique_payments(schedules), PLAN_KEYS, ["payment_no"], columns)
    body = truncate_text(F.col("table"), limit)
    return table.select(*PLAN_KEYS, F.concat(F.lit("```\n"), body, F.lit("\n```")).alias("message"))


def scenario_savings(schedules: DataFrame) -> DataFrame:
    """Each early-repayment plan against the loan's General plan: months and interest saved."""
    per_plan = unique_payments(schedules, by_loan=True).groupBy(*PLAN_KEYS).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("interest_payment").cast(MONEY).alias("total_interest")
    )
    w = Window.partitionBy("loan_id")
    is_general = F.col("scenario") == GENERAL
    with_general = per_plan.withColumns(
        {
            "general_payments": F.max(F.when(is_general, F.col("payments"))).over(w),
            "general_interest": F.max(F.when(is_general, F.col("total_interest"))).over(w),
        }
    )
    return with_general.filter(~is_general).select(
        *PLAN_KEYS,
        "payments",
        "total_interest",
        "general_payments",
        "general_interest",
        (F.col("general_payments") - F.col("payments")).alias("months_saved"),
        (F.col("general_interest") - F.col("total_interest")).cast(MONEY).alias("interest_saved"),
    )


def yearly_totals(schedules: DataFrame) -> DataFrame:
    """Per plan and calendar year: payments, interest and principal paid, year-end balance."""
    df = unique_payments(schedules).withColumn("year", F.year("payment_date"))
    agg = df.groupBy(*PLAN_KEYS, "year").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("interest_payment").cast(MONEY).alias("interest_paid"),
        F.sum("principal_payment").cast(MONEY).alias("principal_paid"),
        F.max(F.struct("payment_no", "debt_balance")).alias("_last"),
    )
    return agg.select(
        *PLAN_KEYS, F.col("year").cast("int"), "payments", "interest_paid", "principal_paid",
        F.col("_last.debt_balance").alias("year_end_balance"),
    )


REPAIR_COLUMNS = [*PAYMENT_KEYS, "payment_date", *AMOUNTS, "restored", "consistent"]


def schedule_repair(schedules: DataFrame) -> DataFrame:
    """Fill null amounts with the only value that the plan's other amounts allow.

    Two rules hold to the cent: a payment is its principal plus its interest, and each balance is
    the one before it (if that payment exists) less the principal. Principals known from their own
    row tie balances together, so a plan falls into stretches of payments whose balances all follow
    from any one of them; a stretch begins where a principal is unknown or the payment before is
    missing. Such an unknown principal is in turn the difference of the balances around it, once
    both stretches have one. No other cell is forced.

    Adds ``restored``, the cells filled in the row, and ``consistent``, false on all rows of a plan
    whose amounts contradict the rules; nothing is filled there. Repairing the result fills
    nothing. All windows share one shuffle by plan.
    """
    plan = Window.partitionBy(*PLAN_KEYS)
    before = plan.orderBy("payment_no")
    stretch = Window.partitionBy(*PLAN_KEYS, "_stretch")
    payment, principal, interest, balance = (F.col(c) for c in AMOUNTS)
    wide = "decimal(38,2)"
    follows = F.coalesce(F.lag("payment_no").over(before) == F.col("payment_no") - 1, F.lit(False))
    rows = unique_payments(schedules).withColumns({"_follows": follows, "_principal": F.coalesce(principal, payment - interest).cast(wide)})
    tied = F.col("_follows") & F.col("_principal").isNotNull()
    rows = rows.withColumn("_stretch", F.sum(F.when(tied, 0).otherwise(1)).over(before)).withColumn(
        # principal repaid since the stretch's first balance
        "_repaid", F.sum(F.when(tied, F.col("_principal")).otherwise(F.lit(0).cast(wide))).over(stretch.orderBy("payment_no")).cast(wide)
    )
    start = balance + F.col("_repaid")
    rows = rows.withColumns({"_start": F.min(start).over(stretch), "_other_start": F.max(start).over(stretch)})
    wrong = (F.col("_start") != F.col("_other_start")) | (payment != principal + interest)
    rows = rows.withColumns({"_balance": F.col("_start") - F.col("_repaid"), "consistent": ~F.max(F.coalesce(wrong, F.lit(False))).over(plan)})
    across = F.when(F.col("_follows"), F.lag("_balance").over(before) - F.col("_balance"))
    rows = rows.withColumn("_principal", F.coalesce("_principal", across))
    forced = {
        "payment_amount": F.col("_principal") + interest,
        "principal_payment": F.col("_principal"),
        "interest_payment": payment - F.col("_principal"),
        "debt_balance": F.col("_balance"),
    }
    filled = {c: F.coalesce(F.col(c), F.when(F.col("consistent"), value)).cast(MONEY) for c, value in forced.items()}
    restored = sum((F.col(c).isNull() & filled[c].isNotNull()).cast("int") for c in AMOUNTS)
    return rows.withColumn("restored", restored).withColumns(filled).select(*REPAIR_COLUMNS)


# ---------------------------------------------------------------------------------------
# Entry points: (spark, folder of input tables) -> result DataFrame
# ---------------------------------------------------------------------------------------


def _schedules(spark: SparkSession, folder: str) -> DataFrame:
    from fieldmill.session import ensure_utc, read_table

    ensure_utc(spark)
    return read_table(spark, folder, "loan_schedules")


def typed_totals(totals: DataFrame) -> DataFrame:
    """The stacked plans with their declared column types."""
    return totals.select(
        F.col("loan_id").cast("bigint"),
        F.col("scenario").cast("string"),
        F.col("payment_no").cast("int"),
        F.col("payment_date").cast("date"),
        *[F.col(c).cast(MONEY) for c in [*AMOUNTS, "interest", "debt"]],
    )


def loan_scenario_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The whole loan job: totals stored with declared types; the store is replaced each run."""
    from fieldmill.session import work_dir

    target = f"{work_dir(spark, 'loans')}/scenario_totals"
    typed_totals(scenario_totals(_schedules(spark, folder))).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def loan_scenario_chart(spark: SparkSession, folder: str) -> DataFrame:
    return scenario_chart(_schedules(spark, folder))


def loan_scenario_chart_long(spark: SparkSession, folder: str) -> DataFrame:
    return scenario_chart_long(_schedules(spark, folder))


def loan_first_payments(spark: SparkSession, folder: str) -> DataFrame:
    return first_payments(_schedules(spark, folder))


def loan_grid_digest(spark: SparkSession, folder: str) -> DataFrame:
    return grid_digest(_schedules(spark, folder))


def loan_markdown_digest(spark: SparkSession, folder: str) -> DataFrame:
    return markdown_digest(_schedules(spark, folder))


def loan_scenario_savings(spark: SparkSession, folder: str) -> DataFrame:
    return scenario_savings(_schedules(spark, folder))


def loan_schedule_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write the repaired schedules, and the plans whose amounts contradict each other in a table
    of their own (``inconsistent_plans``); returns the repaired schedules."""
    from fieldmill.session import work_dir

    root = work_dir(spark, "loan_repair")
    schedule_repair(_schedules(spark, folder)).write.parquet(f"{root}/schedules")
    repaired = spark.read.parquet(f"{root}/schedules")
    plans = repaired.filter(~F.col("consistent")).groupBy(*PLAN_KEYS).agg(F.count(F.lit(1)).alias("payments"))
    plans.write.parquet(f"{root}/inconsistent_plans")
    return repaired


def loan_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_totals(_schedules(spark, folder))


RANGE_SCHEMA = (
    "payment_no int, payment_date date, payment_amount decimal(18,2), principal_payment decimal(18,2), "
    "interest_payment decimal(18,2), debt_balance decimal(18,2)"
)


def read_loan_workbooks(spark: SparkSession, path: str, ranges: dict[str, str] | None = None) -> DataFrame:
    """Schedules from loan workbooks: one workbook per loan (its id in the file name), one
    sheet per scenario, each schedule in the range A1:F<last row> with headers in row 1."""
    from pyspark.sql.types import _parse_datatype_string

    from fieldmill.sources.workbook import workbook_range_scan

    raw = workbook_range_scan(spark, path, _parse_datatype_string(RANGE_SCHEMA), ranges, default_range="A1:F")
    return raw.select(
        F.regexp_extract("_file", r"(\d+)", 1).cast("bigint").alias("loan_id"),
        F.col("_sheet").alias("scenario"),
        "payment_no", "payment_date", *AMOUNTS,
    )


#: Declared column types of the stored plans table.
TOTALS_DDL = (
    "loan_id BIGINT, scenario VARCHAR(64), payment_no INTEGER, payment_date DATE, "
    "payment_amount DECIMAL(18,2), principal_payment DECIMAL(18,2), interest_payment DECIMAL(18,2), "
    "debt_balance DECIMAL(18,2), interest DECIMAL(18,2), debt DECIMAL(18,2)"
)


def loan_totals_typed_reload(spark: SparkSession, folder: str, url: str, table: str = "loan_totals") -> DataFrame:
    """Drop ``table`` in the database at ``url``, recreate it with declared types and load the
    totals; rerunning never duplicates rows. Returns the table as read back."""
    from fieldmill.sources.jdbc import jdbc_read, typed_reload

    totals = typed_totals(scenario_totals(_schedules(spark, folder)))
    typed_reload(totals, url, table, TOTALS_DDL)
    return typed_totals(jdbc_read(spark, url, table))


def loan_totals_append(spark: SparkSession, folder: str, url: str, table: str = "loan_totals") -> DataFrame:
    """Append the totals to ``table`` in the database at ``url``, creating it from the rows'
    own types when absent. Returns the table as read back."""
    from fieldmill.sources.jdbc import jdbc_append, jdbc_read

    jdbc_append(typed_totals(scenario_totals(_schedules(spark, folder))), url, table)
    return jdbc_read(spark, url, table)
