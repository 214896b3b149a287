"""Reference SQL (DuckDB dialect) for the data-quality and canonical reports, used by the tests."""

from lendspark.operators.disbursements_sql import LOAN_KEY_MATCH

DUPLICATE_LOAN_ROWS_SQL = """
SELECT account_id, granted_at, note_id, amount, product_code, loaded_at, remarks,
       count(*) AS copies
FROM loans GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_BALANCE_KEYS_SQL = """
SELECT rtrim(account_id) AS account_id, granted_at, rtrim(note_id) AS note_id, period,
       count(*) AS row_count,
       count(DISTINCT balance) + max(CASE WHEN balance IS NULL THEN 1 ELSE 0 END) AS distinct_balances,
       min(balance) AS min_balance, max(balance) AS max_balance,
       count(DISTINCT balance) + max(CASE WHEN balance IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM loan_balances GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

ORPHAN_BALANCE_ANALYSTS_SQL = """
SELECT analyst_id, count(*) AS row_count, coalesce(sum(balance), 0)::DECIMAL(28,2) AS balance_total,
       min(period) AS first_period, max(period) AS last_period
FROM loan_balances b
WHERE NOT EXISTS (SELECT 1 FROM analysts a WHERE a.analyst_id = b.analyst_id)
GROUP BY analyst_id
"""

LOANS_WITHOUT_BALANCE_SQL = f"""
SELECT rtrim(l.account_id) AS account_id, l.granted_at, rtrim(l.note_id) AS note_id,
       strftime(l.granted_at, '%Y%m') AS period, count(*) AS loan_rows
FROM loans l
WHERE NOT EXISTS (SELECT 1 FROM loan_balances b
                  WHERE {LOAN_KEY_MATCH} AND b.period = strftime(l.granted_at, '%Y%m'))
GROUP BY 1, 2, 3, 4
"""

BALANCES_WITHOUT_LOAN_SQL = f"""
SELECT rtrim(b.account_id) AS account_id, b.granted_at, rtrim(b.note_id) AS note_id,
       count(*) AS row_count, min(b.period) AS first_period, max(b.period) AS last_period,
       bool_or(EXISTS (SELECT 1 FROM loans l
                       WHERE rtrim(l.account_id) = rtrim(b.account_id)
                         AND rtrim(l.note_id) = rtrim(b.note_id)
                         AND CAST(l.granted_at AS DATE) = CAST(b.granted_at AS DATE)))
         AS same_day_loan
FROM loan_balances b
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE {LOAN_KEY_MATCH})
GROUP BY 1, 2, 3
"""

_LOAN_REASON = """CASE
  WHEN account_id IS NULL OR granted_at IS NULL OR note_id IS NULL THEN 'null_key'
  WHEN amount IS NULL THEN 'null_amount'
  WHEN amount <= 0 THEN 'non_positive_amount'
  WHEN product_code IS NULL OR rtrim(product_code) = '' THEN 'null_product'
END"""

QUARANTINE_INVALID_LOANS_SQL = f"""
SELECT * FROM (
  SELECT account_id, granted_at, note_id, amount, product_code, loaded_at, remarks,
         {_LOAN_REASON} AS reason
  FROM loans)
WHERE reason IS NOT NULL
"""

_BALANCE_REASON = """CASE
  WHEN account_id IS NULL OR granted_at IS NULL OR note_id IS NULL OR period IS NULL THEN 'null_key'
  WHEN NOT (regexp_full_match(period, '[0-9]{6}') AND substr(period, 5, 2) BETWEEN '01' AND '12')
    THEN 'bad_period'
  WHEN analyst_id IS NULL THEN 'null_analyst'
  WHEN balance IS NULL THEN 'null_balance'
  WHEN balance < 0 THEN 'negative_balance'
END"""

QUARANTINE_INVALID_BALANCES_SQL = f"""
SELECT * FROM (
  SELECT account_id, granted_at, note_id, period, analyst_id, balance, loaded_at,
         {_BALANCE_REASON} AS reason
  FROM loan_balances)
WHERE reason IS NOT NULL
"""

EXTRACT_BALANCE_PERIOD_SQL = """
SELECT account_id, granted_at, note_id, period, analyst_id, balance
FROM loan_balances WHERE period = '202607'
"""

# Canonical loan per trimmed key: greatest loaded_at, then amount, product code,
# remarks (NULL lowest).
DEDUP_LOANS_SQL = """
SELECT account_id, granted_at, note_id, amount, product_code, loaded_at, remarks
FROM (
  SELECT rtrim(account_id) AS account_id, granted_at, rtrim(note_id) AS note_id, amount,
         product_code, loaded_at, remarks,
         row_number() OVER (PARTITION BY rtrim(account_id), rtrim(note_id), granted_at
                            ORDER BY loaded_at DESC NULLS LAST, amount DESC NULLS LAST,
                                     product_code DESC NULLS LAST, remarks DESC NULLS LAST) AS rn
  FROM loans)
WHERE rn = 1
"""

# Canonical snapshot per trimmed key and period: greatest loaded_at, then
# greatest balance (NULL lowest), then least analyst id (NULL first).
UPSERT_BALANCE_SNAPSHOTS_SQL = """
SELECT account_id, granted_at, note_id, period, analyst_id, balance, loaded_at
FROM (
  SELECT rtrim(account_id) AS account_id, granted_at, rtrim(note_id) AS note_id, period,
         analyst_id, balance, loaded_at,
         row_number() OVER (PARTITION BY rtrim(account_id), rtrim(note_id), granted_at, period
                            ORDER BY loaded_at DESC NULLS LAST, balance DESC NULLS LAST,
                                     analyst_id ASC NULLS FIRST) AS rn
  FROM loan_balances)
WHERE rn = 1
"""

LATEST_BALANCE_PER_LOAN_SQL = """
SELECT account_id, granted_at, note_id, period, analyst_id, balance, loaded_at
FROM (
  SELECT rtrim(account_id) AS account_id, granted_at, rtrim(note_id) AS note_id, period,
         analyst_id, balance, loaded_at,
         row_number() OVER (PARTITION BY rtrim(account_id), rtrim(note_id), granted_at
                            ORDER BY period DESC NULLS LAST, loaded_at DESC NULLS LAST,
                                     balance DESC NULLS LAST, analyst_id ASC NULLS FIRST) AS rn
  FROM loan_balances)
WHERE rn = 1
"""

LATEST_LOANS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY granted_at DESC, note_id DESC, loaded_at DESC,
                                        account_id DESC, amount DESC, product_code DESC,
                                        remarks DESC) AS INTEGER) AS rank,
       account_id, granted_at, note_id, amount, product_code, loaded_at
FROM (SELECT DISTINCT * FROM loans)
ORDER BY rank
LIMIT 100
"""

LATEST_LOANS_PER_ACCOUNT_SQL = """
WITH keyed AS (
  SELECT account_id, granted_at, note_id, amount, product_code
  FROM (
    SELECT rtrim(account_id) AS account_id, granted_at, rtrim(note_id) AS note_id, amount,
           product_code,
           row_number() OVER (PARTITION BY rtrim(account_id), rtrim(note_id), granted_at
                              ORDER BY loaded_at DESC NULLS LAST, amount DESC NULLS LAST,
                                       product_code DESC NULLS LAST) AS rn
    FROM loans)
  WHERE rn = 1
)
SELECT account_id, rank, granted_at, note_id, amount, product_code
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY account_id
                                        ORDER BY granted_at DESC, note_id DESC) AS INTEGER) AS rank
      FROM keyed)
WHERE rank <= 3
"""

# Declared source columns (table, column, type) in the type names Spark reports.
_DECLARED = """
  ('loans', 'account_id', 'string'), ('loans', 'granted_at', 'timestamp_ntz'),
  ('loans', 'note_id', 'string'), ('loans', 'amount', 'decimal(18,2)'),
  ('loans', 'product_code', 'string'),
  ('loan_balances', 'account_id', 'string'), ('loan_balances', 'granted_at', 'timestamp_ntz'),
  ('loan_balances', 'note_id', 'string'), ('loan_balances', 'period', 'string'),
  ('loan_balances', 'analyst_id', 'bigint'), ('loan_balances', 'balance', 'decimal(18,2)'),
  ('analysts', 'analyst_id', 'bigint'), ('analysts', 'user_id', 'string'),
  ('analysts', 'agency_code', 'string'), ('analysts', 'status', 'string'),
  ('users', 'user_id', 'string'), ('users', 'group_id', 'int'), ('users', 'national_id', 'string'),
  ('user_groups', 'group_id', 'int'), ('user_groups', 'group_name', 'string'),
  ('staff', 'national_id', 'string')
"""

VALIDATE_SOURCE_SCHEMAS_SQL = f"""
WITH declared(table_name, column_name, expected_type) AS (VALUES {_DECLARED}),
found AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(data_type) END AS found_type
  FROM information_schema.columns
  WHERE table_name IN ('loans', 'loan_balances', 'analysts', 'users', 'user_groups', 'staff')
)
SELECT coalesce(d.table_name, f.table_name) AS table_name,
       coalesce(d.column_name, f.column_name) AS column_name,
       d.expected_type, f.found_type,
       CASE WHEN f.column_name IS NULL THEN 'missing'
            WHEN d.column_name IS NULL THEN 'extra'
            WHEN d.expected_type = f.found_type THEN 'ok'
            ELSE 'type_mismatch' END AS status
FROM declared d FULL JOIN found f
  ON d.table_name = f.table_name AND lower(d.column_name) = lower(f.column_name)
"""
