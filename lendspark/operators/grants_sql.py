"""Reference SQL (DuckDB dialect) for the reports on granting agencies and targets, used by the tests."""

from lendspark.operators.disbursements_sql import HISTORY_DETAIL_CTE
from lendspark.operators.portfolio_sql import AGENCY_PORTFOLIO_HISTORY_SQL
from lendspark.operators.roster_sql import EXCLUDED_LOGINS, LOGIN, RESOLVED_AGENCY

ASSIGNED_CTE = f"""
assigned AS (
  SELECT a.analyst_id, {LOGIN} AS advisor_id, {RESOLVED_AGENCY} AS agency_id FROM analysts a
)"""

GRANTED_CTE = """
granted AS (
  SELECT rtrim(account_id) AS account_id, rtrim(note_id) AS note_id, granted_at, analyst_id
  FROM loan_grants
  QUALIFY row_number() OVER (PARTITION BY rtrim(account_id), rtrim(note_id), granted_at
                             ORDER BY loaded_at DESC, analyst_id DESC NULLS LAST) = 1
)"""

RECONCILE_GRANTED_PRODUCTION_SQL = f"""
WITH {HISTORY_DETAIL_CTE},{GRANTED_CTE},
loan AS (
  SELECT rtrim(l.account_id) AS account_id, rtrim(l.note_id) AS note_id, l.granted_at, l.amount
  FROM loans l
  WHERE upper(rtrim(l.product_code)) <> '52'
  QUALIFY row_number() OVER (PARTITION BY rtrim(l.account_id), rtrim(l.note_id), l.granted_at
                             ORDER BY l.loaded_at DESC, l.amount DESC NULLS LAST) = 1
),
reports AS (SELECT DISTINCT account_id, note_id, granted_at, coalesce(agency_id, '-') AS agency FROM history),
grants AS (
  SELECT DISTINCT account_id, note_id, granted_at, coalesce(agency_id, '-') AS agency
  FROM granted JOIN roster_daily USING (analyst_id)
),
sides AS (
  SELECT l.*, k.agency,
         EXISTS (FROM grants g WHERE g.account_id = l.account_id AND g.note_id = l.note_id
                 AND g.granted_at = l.granted_at AND g.agency = k.agency) AS here,
         EXISTS (FROM reports r WHERE r.account_id = l.account_id AND r.note_id = l.note_id
                 AND r.granted_at = l.granted_at AND r.agency = k.agency) AS reported,
         EXISTS (FROM reports r WHERE r.account_id = l.account_id AND r.note_id = l.note_id
                 AND r.granted_at = l.granted_at) AS anywhere
  FROM loan l JOIN (FROM reports UNION FROM grants) k USING (account_id, note_id, granted_at)
)
SELECT strftime(granted_at, '%Y%m') AS period, nullif(agency, '-') AS agency_id,
       count(*) FILTER (here) AS granted_count,
       coalesce(sum(amount) FILTER (here), 0)::DECIMAL(28,2) AS granted_amount,
       count(*) FILTER (here AND NOT anywhere) AS uncounted_count,
       coalesce(sum(amount) FILTER (here AND NOT anywhere), 0)::DECIMAL(28,2) AS uncounted_amount,
       count(*) FILTER (here AND anywhere AND NOT reported) AS elsewhere_count,
       coalesce(sum(amount) FILTER (here AND anywhere AND NOT reported), 0)::DECIMAL(28,2) AS elsewhere_amount,
       count(*) FILTER (reported AND NOT here) AS received_count,
       coalesce(sum(amount) FILTER (reported AND NOT here), 0)::DECIMAL(28,2) AS received_amount,
       count(*) FILTER (reported) AS reported_count,
       coalesce(sum(amount) FILTER (reported), 0)::DECIMAL(28,2) AS reported_amount
FROM sides GROUP BY ALL
"""

RECOVERY_POOL_BY_ORIGIN_SQL = f"""
WITH {ASSIGNED_CTE},
portfolio AS ({AGENCY_PORTFOLIO_HISTORY_SQL}),
holders AS (FROM assigned WHERE advisor_id NOT IN {EXCLUDED_LOGINS}),
pooled AS (
  SELECT b.period, rtrim(b.account_id) AS account_id, rtrim(b.note_id) AS note_id, b.granted_at,
         sum(b.balance) AS balance
  FROM loan_balances b JOIN assigned USING (analyst_id)
  WHERE advisor_id = 'RECOVERYPOOL' AND b.balance > 0
  GROUP BY ALL
),
held AS (
  SELECT rtrim(b.account_id) AS account_id, rtrim(b.note_id) AS note_id, b.granted_at, b.period, b.loaded_at,
         b.analyst_id, h.agency_id
  FROM loan_balances b JOIN holders h USING (analyst_id)
  UNION ALL
  SELECT rtrim(g.account_id), rtrim(g.note_id), g.granted_at, '', g.loaded_at, g.analyst_id, h.agency_id
  FROM loan_grants g JOIN holders h USING (analyst_id)
),
traced AS (
  SELECT p.*, h.agency_id
  FROM pooled p LEFT JOIN held h ON h.account_id = p.account_id AND h.note_id = p.note_id
    AND h.granted_at = p.granted_at AND h.period < p.period
  QUALIFY row_number() OVER (PARTITION BY p.account_id, p.note_id, p.granted_at, p.period
                             ORDER BY h.period DESC, h.loaded_at DESC, h.analyst_id DESC) = 1
),
totals AS (
  SELECT period, agency_id, count(*) AS loan_count, sum(balance)::DECIMAL(28,2) AS pool_balance
  FROM traced GROUP BY period, agency_id
)
SELECT t.*, coalesce(p.opening_balance, 0)::DECIMAL(28,2) AS opening_balance,
       t.pool_balance::DOUBLE / (t.pool_balance + coalesce(p.opening_balance, 0))::DOUBLE AS pool_share
FROM totals t LEFT JOIN portfolio p ON p.period = t.period AND p.agency_id IS NOT DISTINCT FROM t.agency_id
"""


def _latest(figure: str) -> str:
    return f"""(SELECT t.{figure} FROM answers t
          WHERE t.agency_id IS NOT DISTINCT FROM a.agency_id AND t.{figure} > 0
          ORDER BY t.received_at DESC, t.{figure} DESC LIMIT 1) AS {figure}"""


TRACK_MONTHLY_TARGETS_SQL = f"""
WITH {HISTORY_DETAIL_CTE},
answers AS (SELECT *, upper(rtrim(agency_code)) AS agency_id FROM agency_targets WHERE period = '202607'),
figures AS (
  SELECT a.agency_id, {_latest("loan_count_target")}, {_latest("loan_amount_target")}, {_latest("advisor_count")}
  FROM (SELECT agency_id FROM roster_daily UNION SELECT agency_id FROM answers) a
),
produced AS (
  SELECT agency_id, count(*) AS loan_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS loan_amount
  FROM history WHERE business_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-08' GROUP BY agency_id
)
SELECT '202607' AS period, f.agency_id, f.loan_count_target, f.loan_amount_target, f.advisor_count,
       f.loan_count_target IS NULL OR f.loan_amount_target IS NULL OR f.advisor_count IS NULL AS reminder_due,
       coalesce(p.loan_count, 0) AS loan_count, coalesce(p.loan_amount, 0)::DECIMAL(28,2) AS loan_amount,
       coalesce(p.loan_count, 0) / f.loan_count_target AS count_rate,
       coalesce(p.loan_amount, 0)::DOUBLE / f.loan_amount_target::DOUBLE AS amount_rate
FROM figures f LEFT JOIN produced p ON p.agency_id IS NOT DISTINCT FROM f.agency_id
"""
