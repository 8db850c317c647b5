"""Reference SQL (DuckDB dialect) for the loan reports, over a view ``loan_schedules``."""

_UNIQUE = """u AS (SELECT DISTINCT ON (loan_id, scenario, payment_no) * FROM loan_schedules)"""

LOAN_SCENARIO_TOTALS_SQL = f"""
WITH {_UNIQUE}
SELECT loan_id, scenario, payment_no, payment_date, payment_amount, principal_payment, interest_payment,
       debt_balance,
       CAST(sum(interest_payment) OVER w AS DECIMAL(18,2)) AS interest,
       CAST(sum(principal_payment) OVER w AS DECIMAL(18,2)) AS debt
FROM u
WINDOW w AS (PARTITION BY loan_id, scenario ORDER BY payment_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LOAN_SCENARIO_CHART_SQL = f"""
WITH t AS ({LOAN_SCENARIO_TOTALS_SQL}),
  r AS (
    SELECT *, CASE WHEN scenario = 'General' THEN 'general'
                   ELSE 's' || dense_rank() OVER (PARTITION BY loan_id ORDER BY CASE WHEN scenario <> 'General'
                        THEN try_cast(scenario AS DOUBLE) END NULLS LAST) END AS plan
    FROM t
  )
SELECT loan_id, payment_no,
  max(interest) FILTER (WHERE plan = 'general') AS interest_general, max(debt) FILTER (WHERE plan = 'general') AS debt_general,
  max(interest) FILTER (WHERE plan = 's1') AS interest_s1, max(debt) FILTER (WHERE plan = 's1') AS debt_s1,
  max(interest) FILTER (WHERE plan = 's2') AS interest_s2, max(debt) FILTER (WHERE plan = 's2') AS debt_s2,
  max(interest) FILTER (WHERE plan = 's3') AS interest_s3, max(debt) FILTER (WHERE plan = 's3') AS debt_s3,
  max(interest) FILTER (WHERE plan = 's4') AS interest_s4, max(debt) FILTER (WHERE plan = 's4') AS debt_s4
FROM r GROUP BY loan_id, payment_no
"""

LOAN_SCENARIO_CHART_LONG_SQL = f"""
WITH t AS ({LOAN_SCENARIO_TOTALS_SQL}),
  r AS (
    SELECT *, CASE WHEN scenario = 'General' THEN 'general'
                   ELSE 's' || dense_rank() OVER (PARTITION BY loan_id ORDER BY CASE WHEN scenario <> 'General'
                        THEN try_cast(scenario AS DOUBLE) END NULLS LAST) END AS plan
    FROM t
  )
SELECT loan_id, plan, scenario, payment_no, interest, debt
FROM r WHERE plan IN ('general', 's1', 's2', 's3', 's4')
"""

LOAN_FIRST_PAYMENTS_SQL = f"""
WITH {_UNIQUE}
SELECT loan_id, scenario, payment_no, payment_date, payment_amount, principal_payment, interest_payment
FROM u QUALIFY row_number() OVER (PARTITION BY loan_id, scenario ORDER BY payment_no) <= 20
"""

LOAN_SCENARIO_SAVINGS_SQL = f"""
WITH {_UNIQUE},
  p AS (SELECT loan_id, scenario, count(*) AS payments, CAST(sum(interest_payment) AS DECIMAL(18,2)) AS total_interest
        FROM u GROUP BY loan_id, scenario),
  g AS (SELECT loan_id, payments AS general_payments, total_interest AS general_interest FROM p WHERE scenario = 'General')
SELECT p.loan_id, p.scenario, payments, total_interest, general_payments, general_interest,
       general_payments - payments AS months_saved,
       CAST(general_interest - total_interest AS DECIMAL(18,2)) AS interest_saved
FROM p LEFT JOIN g USING (loan_id) WHERE p.scenario <> 'General'
"""

LOAN_YEARLY_TOTALS_SQL = f"""
WITH {_UNIQUE}
SELECT loan_id, scenario, CAST(year(payment_date) AS INTEGER) AS year, count(*) AS payments,
       CAST(sum(interest_payment) AS DECIMAL(18,2)) AS interest_paid,
       CAST(sum(principal_payment) AS DECIMAL(18,2)) AS principal_paid,
       (array_agg(debt_balance ORDER BY payment_no DESC))[1] AS year_end_balance
FROM u GROUP BY ALL
"""
