"""Reference SQL (DuckDB dialect) for the arrears reports, used by the tests."""

from lendspark.operators.grants_sql import ASSIGNED_CTE, GRANTED_CTE
from lendspark.operators.portfolio_sql import BALANCE_SUM, PORTFOLIO_ROWS_CTE, TARGETS

# Days past due of each loan and month: the latest row, then the most days.
DAYS_CTE = """
days AS (
  SELECT rtrim(account_id) AS account_id, rtrim(note_id) AS note_id, granted_at, period,
         coalesce(days_past_due, 0) AS days_past_due
  FROM loan_arrears
  QUALIFY row_number() OVER (PARTITION BY rtrim(account_id), rtrim(note_id), granted_at, period
                             ORDER BY loaded_at DESC, days_past_due DESC NULLS LAST) = 1
)"""

AGENCY_ARREARS_RATES_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE},{DAYS_CTE},
t AS (
  SELECT period, agency_id, {BALANCE_SUM} AS opening_balance,
         coalesce(sum(balance) FILTER (days_past_due > 9), 0)::DECIMAL(28,2) AS arrears9_balance,
         coalesce(sum(balance) FILTER (days_past_due > 31), 0)::DECIMAL(28,2) AS arrears31_balance
  FROM portfolio_rows LEFT JOIN days USING (account_id, note_id, granted_at, period)
  GROUP BY period, agency_id
)
SELECT *, arrears9_balance::DOUBLE / opening_balance::DOUBLE AS arrears9_rate,
       arrears31_balance::DOUBLE / opening_balance::DOUBLE AS arrears31_rate, {TARGETS}
FROM t
"""

BAND = """CASE WHEN coalesce(days_past_due, 0) > 31 THEN 'over31'
               WHEN coalesce(days_past_due, 0) > 9 THEN 'over9' ELSE 'current' END"""

ARREARS_ROLL_RATES_SQL = f"""
WITH {PORTFOLIO_ROWS_CTE},{DAYS_CTE},
held AS (
  SELECT DISTINCT rtrim(b.account_id) AS account_id, rtrim(b.note_id) AS note_id, b.granted_at, b.period,
         {BAND} AS to_band
  FROM loan_balances b LEFT JOIN days d ON d.account_id = rtrim(b.account_id) AND d.note_id = rtrim(b.note_id)
    AND d.granted_at = b.granted_at AND d.period = b.period
  WHERE b.balance > 0
),
earlier AS (
  SELECT strftime(strptime(period, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS period, agency_id, account_id,
         note_id, granted_at, balance, {BAND} AS from_band
  FROM portfolio_rows LEFT JOIN days USING (account_id, note_id, granted_at, period)
),
moved AS (
  SELECT period, agency_id, from_band, coalesce(to_band, 'no_balance') AS to_band, {BALANCE_SUM} AS balance
  FROM earlier LEFT JOIN held USING (account_id, note_id, granted_at, period)
  WHERE period IN (SELECT period FROM loan_balances)
  GROUP BY ALL
)
SELECT *, balance::DOUBLE / (sum(balance) OVER (PARTITION BY period, agency_id, from_band))::DOUBLE AS share
FROM moved
"""

ARREARS_BY_GRANT_MONTH_SQL = f"""
WITH {ASSIGNED_CTE},{GRANTED_CTE},{DAYS_CTE},
canonical AS (
  SELECT rtrim(account_id) AS account_id, rtrim(note_id) AS note_id, granted_at, amount,
         strftime(granted_at, '%Y%m') AS grant_month
  FROM loans
  WHERE granted_at < TIMESTAMP '2026-08-01'
  QUALIFY row_number() OVER (PARTITION BY rtrim(account_id), rtrim(note_id), granted_at
                             ORDER BY loaded_at DESC, amount DESC NULLS LAST) = 1
),
aged AS (
  SELECT c.*, a.agency_id,
         unnest(range(0, 1 + date_diff('month', c.granted_at, TIMESTAMP '2026-07-01')))::INT AS age
  FROM canonical c LEFT JOIN granted g USING (account_id, note_id, granted_at)
  LEFT JOIN assigned a USING (analyst_id)
),
worst AS (
  SELECT s.grant_month, s.agency_id, s.age, s.amount, coalesce(max(d.days_past_due), 0) AS days
  FROM aged s LEFT JOIN days d ON d.account_id = s.account_id AND d.note_id = s.note_id
    AND d.granted_at = s.granted_at AND d.period >= s.grant_month
    AND d.period <= strftime(s.granted_at + to_months(s.age), '%Y%m')
  GROUP BY s.account_id, s.note_id, s.granted_at, s.grant_month, s.agency_id, s.age, s.amount
)
SELECT grant_month, agency_id, age, count(*) AS loan_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS loan_amount,
       count(*) FILTER (days > 9) AS arrears9_count, count(*) FILTER (days > 31) AS arrears31_count,
       coalesce(sum(amount) FILTER (days > 31), 0)::DECIMAL(28,2) AS arrears31_amount,
       arrears31_count / loan_count AS arrears31_rate
FROM worst GROUP BY grant_month, agency_id, age
"""
