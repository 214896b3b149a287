"""Reference SQL (DuckDB dialect) for the portfolio reports, used by the tests.

Default period 202607; backfilled periods 202601 to 202607.
"""

from lendspark.operators.disbursements_sql import ANALYST_STAGE_CTE, DAY_DETAIL_BODY, LOAN_KEY_MATCH
from lendspark.operators.roster_sql import ROSTER_PORTFOLIO_CTE

PERIOD = "'202607'"
TARGETS = "0.1000::DECIMAL(5,4) AS arrears9_target, 0.0200::DECIMAL(5,4) AS arrears31_target"

PORTFOLIO_ROWS_CTE = ROSTER_PORTFOLIO_CTE + """,
portfolio_rows AS (
  SELECT b.period, r.analyst_id, r.advisor_id, r.agency_id, rtrim(b.account_id) AS account_id,
         rtrim(b.note_id) AS note_id, b.granted_at, b.balance
  FROM loan_balances b JOIN roster_portfolio r ON r.analyst_id = b.analyst_id
  WHERE b.balance > 0
)"""

BALANCE_SUM = "sum(balance)::DECIMAL(28,2)"

PORTFOLIO_DETAIL_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE}
SELECT period, analyst_id, advisor_id, agency_id, account_id, note_id, granted_at, balance
FROM portfolio_rows WHERE period = {PERIOD}
"""

AGENCY_PORTFOLIO_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE}
SELECT period, agency_id, {BALANCE_SUM} AS opening_balance, {TARGETS}
FROM portfolio_rows WHERE period = {PERIOD} GROUP BY period, agency_id
"""

ADVISOR_PORTFOLIO_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE}
SELECT period, advisor_id, agency_id, {BALANCE_SUM} AS opening_balance, {TARGETS}
FROM portfolio_rows WHERE period = {PERIOD} GROUP BY period, advisor_id, agency_id
"""

ADVISOR_PORTFOLIO_LOAD_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE}
SELECT period, advisor_id, {BALANCE_SUM} AS opening_balance, {TARGETS}
FROM portfolio_rows WHERE period = {PERIOD} GROUP BY period, advisor_id, agency_id
"""

AGENCY_PORTFOLIO_HISTORY_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE}
SELECT period, agency_id, {BALANCE_SUM} AS opening_balance, {TARGETS}
FROM portfolio_rows GROUP BY period, agency_id
"""

ADVISOR_PORTFOLIO_HISTORY_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE}
SELECT period, advisor_id, agency_id, {BALANCE_SUM} AS opening_balance, {TARGETS}
FROM portfolio_rows GROUP BY period, advisor_id, agency_id
"""

BACKFILL_PORTFOLIO_PERIODS_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE}
SELECT period, agency_id, {BALANCE_SUM} AS opening_balance, {TARGETS}
FROM portfolio_rows WHERE period BETWEEN '202601' AND '202607' GROUP BY period, agency_id
"""

PORTFOLIO_CHANGE_BY_AGENCY_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE},
h AS (SELECT period, agency_id, {BALANCE_SUM} AS opening_balance
      FROM portfolio_rows GROUP BY period, agency_id)
SELECT c.period, c.agency_id, c.opening_balance, p.opening_balance AS previous_balance,
       (c.opening_balance - p.opening_balance)::DECIMAL(29,2) AS change
FROM h c LEFT JOIN h p
  ON p.period = strftime(strptime(c.period, '%Y%m') - INTERVAL 1 MONTH, '%Y%m')
 AND p.agency_id IS NOT DISTINCT FROM c.agency_id
"""

RECONCILE_ADVISOR_AGENCY_PORTFOLIO_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE},
ag AS (SELECT period, agency_id, {BALANCE_SUM} AS agency_total
       FROM portfolio_rows GROUP BY period, agency_id),
adv AS (SELECT period, agency_id, sum(opening_balance)::DECIMAL(38,2) AS advisor_total
        FROM (SELECT period, advisor_id, agency_id, {BALANCE_SUM} AS opening_balance
              FROM portfolio_rows GROUP BY period, advisor_id, agency_id)
        GROUP BY period, agency_id)
SELECT coalesce(ag.period, adv.period) AS period, coalesce(ag.agency_id, adv.agency_id) AS agency_id,
       agency_total, advisor_total,
       coalesce(agency_total = advisor_total, FALSE) AS matches
FROM ag FULL JOIN adv ON ag.period = adv.period
  AND ag.agency_id IS NOT DISTINCT FROM adv.agency_id
"""

AGENCY_MONTHLY_SCORECARD_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE},
history AS (
  SELECT strftime(l.granted_at, '%Y%m') AS period, r.agency_id, l.amount
  FROM loans l
  JOIN loan_balances b ON {LOAN_KEY_MATCH} AND b.period = strftime(l.granted_at, '%Y%m')
  JOIN roster_daily r ON r.analyst_id = b.analyst_id
  WHERE upper(rtrim(l.product_code)) IS NOT NULL AND upper(rtrim(l.product_code)) <> '52'
),
port AS (SELECT period, agency_id, {BALANCE_SUM} AS opening_balance
         FROM portfolio_rows GROUP BY period, agency_id),
prod AS (SELECT period, agency_id, count(*) AS loan_count,
                coalesce(sum(amount), 0)::DECIMAL(28,2) AS loan_amount
         FROM history GROUP BY period, agency_id)
SELECT coalesce(port.period, prod.period) AS period,
       coalesce(port.agency_id, prod.agency_id) AS agency_id, port.opening_balance,
       coalesce(prod.loan_count, 0) AS loan_count,
       coalesce(prod.loan_amount, 0)::DECIMAL(28,2) AS loan_amount, {TARGETS}
FROM port FULL JOIN prod ON port.period = prod.period
  AND port.agency_id IS NOT DISTINCT FROM prod.agency_id
"""

ADVISOR_MONTHLY_SCORECARD_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE},
history AS (
  SELECT strftime(l.granted_at, '%Y%m') AS period, r.advisor_id, r.agency_id, l.amount
  FROM loans l
  JOIN loan_balances b ON {LOAN_KEY_MATCH} AND b.period = strftime(l.granted_at, '%Y%m')
  JOIN roster_daily r ON r.analyst_id = b.analyst_id
  WHERE upper(rtrim(l.product_code)) IS NOT NULL AND upper(rtrim(l.product_code)) <> '52'
),
port AS (SELECT period, advisor_id, agency_id, {BALANCE_SUM} AS opening_balance
         FROM portfolio_rows GROUP BY period, advisor_id, agency_id),
prod AS (SELECT period, advisor_id, agency_id, count(*) AS loan_count,
                coalesce(sum(amount), 0)::DECIMAL(28,2) AS loan_amount
         FROM history GROUP BY period, advisor_id, agency_id)
SELECT coalesce(port.period, prod.period) AS period,
       coalesce(port.advisor_id, prod.advisor_id) AS advisor_id,
       coalesce(port.agency_id, prod.agency_id) AS agency_id, port.opening_balance,
       coalesce(prod.loan_count, 0) AS loan_count,
       coalesce(prod.loan_amount, 0)::DECIMAL(28,2) AS loan_amount
FROM port FULL JOIN prod ON port.period = prod.period AND port.advisor_id = prod.advisor_id
  AND port.agency_id IS NOT DISTINCT FROM prod.agency_id
"""

TOP_ADVISORS_BY_PORTFOLIO_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE},
adv AS (SELECT period, advisor_id, agency_id, {BALANCE_SUM} AS opening_balance
        FROM portfolio_rows WHERE period = {PERIOD} GROUP BY period, advisor_id, agency_id)
SELECT period, agency_id, rank, advisor_id, opening_balance
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY agency_id
                                        ORDER BY opening_balance DESC, advisor_id) AS INTEGER) AS rank
      FROM adv)
WHERE rank <= 5
"""

PORTFOLIO_EXCLUSION_SUMMARY_SQL = f"""
WITH {ANALYST_STAGE_CTE}
SELECT CASE WHEN NOT coalesce(b.balance > 0, FALSE) THEN 'non_positive'
            WHEN s.portfolio_stage IS NULL THEN 'no_assignment'
            WHEN s.portfolio_stage = 1 THEN 'inactive'
            WHEN s.portfolio_stage = 2 THEN 'no_login'
            WHEN s.portfolio_stage = 3 THEN 'not_credit_group'
            WHEN s.portfolio_stage = 4 THEN 'excluded_login'
            WHEN s.portfolio_stage = 5 THEN 'no_staff'
            ELSE 'kept' END AS reason,
       count(*) AS snapshot_rows, coalesce(sum(b.balance), 0)::DECIMAL(28,2) AS balance_total
FROM loan_balances b LEFT JOIN stage s ON s.analyst_id = b.analyst_id
WHERE b.period = {PERIOD}
GROUP BY 1
"""

PORTFOLIO_BY_PRODUCT_SQL = f"""
SELECT b.period, upper(rtrim(l.product_code)) AS product_code, count(*) AS row_count,
       sum(b.balance)::DECIMAL(28,2) AS balance_total
FROM loan_balances b JOIN loans l ON {LOAN_KEY_MATCH}
WHERE b.balance > 0
GROUP BY 1, 2
"""

PORTFOLIO_RUNOFF_BY_COHORT_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE}
SELECT strftime(granted_at, '%Y%m') AS cohort, period, agency_id,
       CAST(datediff('month', strptime(strftime(granted_at, '%Y%m'), '%Y%m'),
                     strptime(period, '%Y%m')) AS INTEGER) AS months_since_grant,
       {BALANCE_SUM} AS opening_balance
FROM portfolio_rows GROUP BY 1, 2, 3, 4
"""

ADVISOR_PORTFOLIO_SHARE_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE},
adv AS (SELECT period, advisor_id, agency_id, {BALANCE_SUM} AS opening_balance
        FROM portfolio_rows GROUP BY period, advisor_id, agency_id),
ag AS (SELECT period, agency_id, {BALANCE_SUM} AS agency_balance
       FROM portfolio_rows GROUP BY period, agency_id)
SELECT adv.period, adv.agency_id, adv.advisor_id, adv.opening_balance, ag.agency_balance,
       CAST(adv.opening_balance AS DOUBLE) / CAST(ag.agency_balance AS DOUBLE) AS share
FROM adv JOIN ag ON adv.period = ag.period AND adv.agency_id IS NOT DISTINCT FROM ag.agency_id
"""

# Steps of the full refresh for as_of 2026-07-08 and its period: the daily load
# fails on a NULL or non-numeric agency and stops the later steps; an empty
# result is skipped.
REFRESH_ALL_FACTS_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE},{DAY_DETAIL_BODY},
daily AS (SELECT count(*) AS n,
                 count(*) FILTER (WHERE agency_id IS NULL
                                  OR NOT regexp_full_match(agency_id, '[0-9]+')) AS bad
          FROM (SELECT DISTINCT agency_id FROM detail)),
agency AS (SELECT count(*) AS n FROM (SELECT DISTINCT agency_id FROM portfolio_rows
                                      WHERE period = {PERIOD})),
advisor AS (SELECT count(*) AS n FROM (SELECT DISTINCT advisor_id, agency_id FROM portfolio_rows
                                       WHERE period = {PERIOD})),
s AS (
  SELECT 1 AS k, 'daily' AS step,
         CASE WHEN bad > 0 THEN 'failed' WHEN n = 0 THEN 'skipped' ELSE 'loaded' END AS status,
         n FROM daily
  UNION ALL
  SELECT 2, 'agency', CASE WHEN (SELECT bad FROM daily) > 0 THEN 'not_run'
                           WHEN n = 0 THEN 'skipped' ELSE 'loaded' END, n FROM agency
  UNION ALL
  SELECT 3, 'advisor', CASE WHEN (SELECT bad FROM daily) > 0 THEN 'not_run'
                            WHEN n = 0 THEN 'skipped' ELSE 'loaded' END, n FROM advisor
)
SELECT step, status, CASE WHEN status = 'loaded' THEN n ELSE 0 END AS rows_written FROM s
"""

_MOVEMENTS = {
    "previous_balance": "before",
    "granted": "CASE WHEN before = 0 AND strftime(granted_at, '%Y%m') = period THEN now END",
    "moved_in": "CASE WHEN before = 0 AND strftime(granted_at, '%Y%m') <> period THEN now END",
    "balance_change": "CASE WHEN before > 0 AND now > 0 THEN now - before END",
    "moved_out": "CASE WHEN now = 0 AND held THEN -before END",
    "paid_off": "CASE WHEN now = 0 AND NOT held THEN -before END",
    "opening_balance": "now",
}

PORTFOLIO_MOVEMENT_BY_AGENCY_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE},
months AS (
  SELECT DISTINCT period, strftime(strptime(period || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m') AS previous
  FROM loan_balances
),
compared AS (
  SELECT m.period, r.agency_id, r.account_id, r.note_id, r.granted_at,
         sum(CASE WHEN r.period = m.period THEN r.balance ELSE 0 END) AS now,
         sum(CASE WHEN r.period = m.previous THEN r.balance ELSE 0 END) AS before
  FROM months m JOIN portfolio_rows r ON r.period IN (m.period, m.previous)
  WHERE m.previous IN (SELECT period FROM months)
  GROUP BY ALL
),
marked AS (
  SELECT c.*, EXISTS (SELECT 1 FROM loan_balances b
                      WHERE b.period = c.period AND b.balance > 0 AND rtrim(b.account_id) = c.account_id
                        AND rtrim(b.note_id) = c.note_id AND b.granted_at = c.granted_at) AS held
  FROM compared c
)
SELECT period, agency_id, {", ".join(f"coalesce(sum({c}), 0)::DECIMAL(28,2) AS {n}" for n, c in _MOVEMENTS.items())}
FROM marked GROUP BY period, agency_id
"""
