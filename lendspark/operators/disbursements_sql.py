"""Reference SQL (DuckDB dialect) for the production reports, used by the tests.

Defaults: as_of 2026-07-08 (period 202607); backfill days 2026-06-15 to
2026-07-31.
"""

from lendspark.operators.roster_sql import ROSTER_DAILY_CTE

AS_OF = "DATE '2026-07-08'"
AS_OF_PERIOD = "'202607'"
BACKFILL_FIRST = "DATE '2026-06-15'"
BACKFILL_LAST = "DATE '2026-07-31'"

# Eligible product: present and not excluded after normalisation.
PRODUCT_OK = "(upper(rtrim(l.product_code)) IS NOT NULL AND upper(rtrim(l.product_code)) <> '52')"

LOAN_KEY_MATCH = """rtrim(b.account_id) = rtrim(l.account_id)
    AND rtrim(b.note_id) = rtrim(l.note_id)
    AND b.granted_at = l.granted_at"""

# One-day detail: loans of as_of matched to the as_of month's snapshot and roster.
DAY_DETAIL_BODY = f"""
detail AS (
  SELECT {AS_OF} AS business_date, {AS_OF_PERIOD} AS period, r.agency_id, r.advisor_id,
         r.analyst_id, rtrim(l.account_id) AS account_id, rtrim(l.note_id) AS note_id,
         l.granted_at, l.amount, l.loaded_at
  FROM loans l
  JOIN loan_balances b ON {LOAN_KEY_MATCH} AND b.period = {AS_OF_PERIOD}
  JOIN roster_daily r ON r.analyst_id = b.analyst_id
  WHERE CAST(l.granted_at AS DATE) = {AS_OF} AND {PRODUCT_OK}
)"""

DAY_DETAIL_CTE = ROSTER_DAILY_CTE + "," + DAY_DETAIL_BODY

# History detail: every loan matched to the snapshot of its own grant month.
HISTORY_DETAIL_CTE = ROSTER_DAILY_CTE + f""",
history AS (
  SELECT CAST(l.granted_at AS DATE) AS business_date, strftime(l.granted_at, '%Y%m') AS period,
         r.agency_id, r.advisor_id, r.analyst_id, rtrim(l.account_id) AS account_id,
         rtrim(l.note_id) AS note_id, l.granted_at, l.amount
  FROM loans l
  JOIN loan_balances b ON {LOAN_KEY_MATCH} AND b.period = strftime(l.granted_at, '%Y%m')
  JOIN roster_daily r ON r.analyst_id = b.analyst_id
  WHERE {PRODUCT_OK}
)"""

AMOUNT_SUM = "coalesce(sum(amount), 0)::DECIMAL(28,2)"

LOAN_BALANCE_MATCH_SQL = f"""
SELECT rtrim(l.account_id) AS account_id, l.granted_at, rtrim(l.note_id) AS note_id,
       l.amount, l.product_code, b.period, b.analyst_id, b.balance
FROM loans l JOIN loan_balances b ON {LOAN_KEY_MATCH}
WHERE b.period = {AS_OF_PERIOD}
"""

DISBURSEMENT_DETAIL_SQL = f"""
WITH {DAY_DETAIL_CTE}
SELECT business_date, period, agency_id, advisor_id, analyst_id, account_id, note_id,
       granted_at, amount
FROM detail
"""

DAILY_DISBURSEMENTS_SQL = f"""
WITH {DAY_DETAIL_CTE}
SELECT business_date, period, CAST(agency_id AS INTEGER) AS agency_id,
       count(*) AS loan_count, {AMOUNT_SUM} AS loan_amount
FROM detail GROUP BY business_date, period, CAST(agency_id AS INTEGER)
"""

MONTHLY_DISBURSEMENTS_BY_AGENCY_SQL = f"""
WITH {HISTORY_DETAIL_CTE}
SELECT period, agency_id, count(*) AS loan_count, {AMOUNT_SUM} AS loan_amount
FROM history GROUP BY period, agency_id
"""

ADVISOR_DAILY_DISBURSEMENTS_SQL = f"""
WITH {HISTORY_DETAIL_CTE}
SELECT business_date, advisor_id, agency_id, count(*) AS loan_count, {AMOUNT_SUM} AS loan_amount
FROM history GROUP BY business_date, advisor_id, agency_id
"""

ADVISOR_MONTHLY_PRODUCTION_SQL = f"""
WITH {HISTORY_DETAIL_CTE}
SELECT period, advisor_id, agency_id, count(*) AS loan_count, {AMOUNT_SUM} AS loan_amount
FROM history GROUP BY period, advisor_id, agency_id
"""

BACKFILL_DAILY_DISBURSEMENTS_SQL = f"""
WITH {HISTORY_DETAIL_CTE}
SELECT business_date, period, CAST(agency_id AS INTEGER) AS agency_id, count(*) AS loan_count,
       {AMOUNT_SUM} AS loan_amount
FROM history
WHERE business_date BETWEEN {BACKFILL_FIRST} AND {BACKFILL_LAST}
GROUP BY business_date, period, CAST(agency_id AS INTEGER)
"""

# Days of the daily table that are written: a day with a NULL agency is never written.
WRITTEN_DAYS_SQL = """
SELECT business_date, period, CAST(agency_id AS INTEGER) AS agency_id, count(*) AS loan_count,
       {amount} AS loan_amount
FROM history
WHERE {where}
  AND business_date NOT IN (SELECT business_date FROM history WHERE agency_id IS NULL)
GROUP BY business_date, period, CAST(agency_id AS INTEGER)
"""

RESUME_BACKFILL_AFTER_STOP_SQL = f"WITH {HISTORY_DETAIL_CTE}" + WRITTEN_DAYS_SQL.format(
    amount=AMOUNT_SUM, where=f"business_date BETWEEN {BACKFILL_FIRST} AND {BACKFILL_LAST}")

INTRADAY_DISBURSEMENTS_ASOF_SQL = f"""
WITH {DAY_DETAIL_CTE},
cutoffs AS (
  SELECT CAST({AS_OF} AS TIMESTAMP) + k * INTERVAL 1 HOUR AS cutoff FROM range(1, 25) t(k)
)
SELECT c.cutoff, d.agency_id, count(*) AS loan_count, {AMOUNT_SUM} AS loan_amount
FROM cutoffs c JOIN detail d ON d.loaded_at <= c.cutoff
GROUP BY c.cutoff, d.agency_id
"""

# Stage of the best roster chain of an analyst id: 1 inactive, 2 no login,
# 3 not credit group, 4 excluded login, 5 passes (6 with staff when required).
ANALYST_STAGE_CTE = """
chain AS (
  SELECT a.analyst_id,
         coalesce(upper(rtrim(a.status)) = 'A', FALSE) AS active,
         u.user_id IS NOT NULL AS has_login,
         g.group_id IS NOT NULL AS credit,
         coalesce(upper(rtrim(a.user_id)) NOT IN ('RECOVERYPOOL', 'LEGALDESK7', 'TRANSFERS6'),
                  FALSE) AS not_excluded,
         s.nid IS NOT NULL AS in_staff
  FROM analysts a
  LEFT JOIN users u ON upper(rtrim(u.user_id)) = upper(rtrim(a.user_id))
  LEFT JOIN (SELECT DISTINCT group_id FROM user_groups
             WHERE upper(rtrim(group_name)) = 'CREDITOS') g ON g.group_id = u.group_id
  LEFT JOIN (SELECT DISTINCT upper(rtrim(national_id)) AS nid FROM staff) s
         ON s.nid = upper(rtrim(u.national_id))
),
stage AS (
  SELECT analyst_id,
         max(CASE WHEN NOT active THEN 1 WHEN NOT has_login THEN 2 WHEN NOT credit THEN 3
                  WHEN NOT not_excluded THEN 4 ELSE 5 END) AS daily_stage,
         max(CASE WHEN NOT active THEN 1 WHEN NOT has_login THEN 2 WHEN NOT credit THEN 3
                  WHEN NOT not_excluded THEN 4 WHEN NOT in_staff THEN 5 ELSE 6 END)
           AS portfolio_stage
  FROM chain GROUP BY analyst_id
)"""

ELIGIBILITY_EXCLUSION_SUMMARY_SQL = f"""
WITH {ANALYST_STAGE_CTE},
day_loans AS (
  SELECT l.*, {PRODUCT_OK} AS product_ok FROM loans l
  WHERE CAST(l.granted_at AS DATE) = {AS_OF}
),
scored AS (
  SELECT l.amount,
         CASE WHEN NOT l.product_ok THEN 0
              ELSE 1 + coalesce((
                SELECT max(1 + coalesce(s.daily_stage, 0))
                FROM loan_balances b LEFT JOIN stage s ON s.analyst_id = b.analyst_id
                WHERE {LOAN_KEY_MATCH} AND b.period = {AS_OF_PERIOD}), 0)
         END AS st
  FROM day_loans l
)
SELECT CASE st WHEN 0 THEN 'product' WHEN 1 THEN 'no_balance' WHEN 2 THEN 'no_assignment'
               WHEN 3 THEN 'inactive' WHEN 4 THEN 'no_login' WHEN 5 THEN 'not_credit_group'
               WHEN 6 THEN 'excluded_login' ELSE 'eligible' END AS reason,
       count(*) AS loan_rows, {AMOUNT_SUM} AS amount_total
FROM scored GROUP BY 1
"""

DISBURSEMENTS_BY_PRODUCT_SQL = f"""
SELECT CAST(granted_at AS DATE) AS business_date, upper(rtrim(product_code)) AS product_code,
       count(*) AS loan_count, {AMOUNT_SUM} AS loan_amount
FROM loans GROUP BY 1, 2
"""

LATE_LOAN_ARRIVALS_SQL = """
SELECT CAST(granted_at AS DATE) AS business_date, count(*) AS late_rows,
       max(loaded_at) AS latest_loaded_at,
       CAST(max(CAST(loaded_at AS DATE) - CAST(granted_at AS DATE)) AS INTEGER) AS max_delay_days
FROM loans
WHERE CAST(loaded_at AS DATE) > CAST(granted_at AS DATE)
GROUP BY 1
"""

MONTH_TO_DATE_DISBURSEMENTS_SQL = f"""
WITH {HISTORY_DETAIL_CTE},
daily AS (SELECT business_date, period, agency_id, count(*) AS loan_count, {AMOUNT_SUM} AS loan_amount
          FROM history GROUP BY business_date, period, agency_id)
SELECT business_date, period, agency_id, loan_count, loan_amount,
       sum(loan_count) OVER w AS mtd_loan_count,
       (sum(loan_amount) OVER w)::DECIMAL(28,2) AS mtd_loan_amount
FROM daily
WINDOW w AS (PARTITION BY period, agency_id ORDER BY business_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Exact distinct borrowers (right-trimmed account ids) per grant month and agency.
APPROX_DISTINCT_BORROWERS_BY_AGENCY_SQL = f"""
WITH {HISTORY_DETAIL_CTE}
SELECT period, agency_id, CAST(count(DISTINCT account_id) AS DOUBLE) AS approx_borrowers
FROM history GROUP BY period, agency_id
"""

# Exact percentiles of eligible amounts, every repeat counted: the smallest
# amount whose cumulative count reaches p times the group's count.
APPROX_LOAN_AMOUNT_QUANTILES_SQL = f"""
WITH {HISTORY_DETAIL_CTE},
c AS (SELECT period, agency_id, CAST(amount AS DOUBLE) AS a, count(*) AS w
      FROM history WHERE amount IS NOT NULL GROUP BY ALL),
cum AS (SELECT period, agency_id, a,
               sum(w) OVER (PARTITION BY period, agency_id ORDER BY a
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
               sum(w) OVER (PARTITION BY period, agency_id) AS tot
        FROM c)
SELECT period, agency_id,
       min(a) FILTER (WHERE cw >= 0.25 * tot) AS p25,
       min(a) FILTER (WHERE cw >= 0.5 * tot) AS p50,
       min(a) FILTER (WHERE cw >= 0.75 * tot) AS p75,
       min(a) FILTER (WHERE cw >= 0.9 * tot) AS p90
FROM cum GROUP BY period, agency_id
"""

AGENCY_ADVISOR_PRODUCTIVITY_SQL = f"""
WITH {HISTORY_DETAIL_CTE},
staffed AS (SELECT agency_id, count(DISTINCT advisor_id) AS advisor_count FROM roster_daily GROUP BY agency_id),
produced AS (SELECT agency_id, count(DISTINCT advisor_id) AS producing, count(*) AS n, {AMOUNT_SUM} AS a
             FROM history WHERE period = {AS_OF_PERIOD} GROUP BY agency_id)
SELECT {AS_OF_PERIOD} AS period, s.agency_id, advisor_count, coalesce(producing, 0) AS producing_advisors,
       coalesce(n, 0) AS loan_count, coalesce(a, 0)::DECIMAL(28,2) AS loan_amount,
       coalesce(n, 0)::DOUBLE / advisor_count AS loans_per_advisor,
       coalesce(a, 0)::DOUBLE / advisor_count AS amount_per_advisor
FROM staffed s LEFT JOIN produced p ON p.agency_id IS NOT DISTINCT FROM s.agency_id
"""

NEW_AND_RETURNING_BORROWERS_SQL = f"""
WITH {HISTORY_DETAIL_CTE},
marked AS (
  SELECT h.*, EXISTS (SELECT 1 FROM loans e WHERE rtrim(e.account_id) = h.account_id
                      AND e.granted_at < h.granted_at) AS returning_borrower
  FROM history h
)
SELECT period, agency_id,
       count(*) FILTER (NOT returning_borrower) AS new_count,
       coalesce(sum(amount) FILTER (NOT returning_borrower), 0)::DECIMAL(28,2) AS new_amount,
       count(*) FILTER (returning_borrower) AS returning_count,
       coalesce(sum(amount) FILTER (returning_borrower), 0)::DECIMAL(28,2) AS returning_amount
FROM marked GROUP BY period, agency_id
"""
