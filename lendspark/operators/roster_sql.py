"""Reference SQL (DuckDB dialect) for the roster reports, used by the tests.

Each constant states, over the raw tables registered as views under their
own names, what the matching DataFrame report returns with its default
parameters.  The shared pieces below are the same rules in plain SQL.
"""

from lendspark.policy import DEFAULT_AGENCY_RULES

# norm(x): trailing spaces removed, upper case
LOGIN = "upper(rtrim(a.user_id))"
HOME = "upper(rtrim(a.agency_code))"

# Reporting agency: the first of the policy's rules that fits, else the home agency.
RESOLVED_AGENCY = "CASE " + " ".join(
    f"WHEN {HOME} = '{home}' AND {LOGIN} LIKE '%{suffix}' THEN '{agency}'"
    for home, suffix, agency in DEFAULT_AGENCY_RULES) + f" ELSE {HOME} END"

EXCLUDED_LOGINS = "('RECOVERYPOOL', 'LEGALDESK7', 'TRANSFERS6')"

ROSTER_DAILY_CTE = f"""
roster_daily AS (
  SELECT a.analyst_id, {LOGIN} AS advisor_id, {RESOLVED_AGENCY} AS agency_id,
         a.agency_code, u.national_id
  FROM analysts a
  JOIN users u ON upper(rtrim(u.user_id)) = {LOGIN}
  JOIN user_groups g ON g.group_id = u.group_id
  WHERE upper(rtrim(a.status)) = 'A'
    AND upper(rtrim(g.group_name)) = 'CREDITOS'
    AND {LOGIN} NOT IN {EXCLUDED_LOGINS}
)"""

ROSTER_PORTFOLIO_CTE = ROSTER_DAILY_CTE + """,
roster_portfolio AS (
  SELECT r.analyst_id, r.advisor_id, r.agency_id
  FROM roster_daily r
  JOIN staff s ON upper(rtrim(s.national_id)) = upper(rtrim(r.national_id))
)"""

ADVISOR_ROSTER_DAILY_SQL = f"""
WITH {ROSTER_DAILY_CTE}
SELECT analyst_id, advisor_id, agency_id FROM roster_daily
"""

ADVISOR_ROSTER_PORTFOLIO_SQL = f"""
WITH {ROSTER_PORTFOLIO_CTE}
SELECT analyst_id, advisor_id, agency_id FROM roster_portfolio
"""

ANALYST_AGENCY_RESOLUTION_SQL = f"""
SELECT analyst_id, advisor_id, home_agency, agency_id,
       CASE WHEN regexp_full_match(agency_id, '[0-9]+') THEN CAST(agency_id AS INTEGER) END
         AS agency_number
FROM (
  SELECT a.analyst_id, {LOGIN} AS advisor_id, {HOME} AS home_agency,
         {RESOLVED_AGENCY} AS agency_id
  FROM analysts a
)
"""

ADVISORS_MISSING_STAFF_SQL = f"""
WITH {ROSTER_PORTFOLIO_CTE}
SELECT DISTINCT analyst_id, advisor_id, agency_id, national_id
FROM roster_daily d
WHERE NOT EXISTS (SELECT 1 FROM roster_portfolio p WHERE p.analyst_id = d.analyst_id)
"""

ANALYSTS_WITHOUT_LOGIN_SQL = f"""
SELECT a.analyst_id, a.user_id, a.agency_code, a.status
FROM analysts a
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE upper(rtrim(u.user_id)) = {LOGIN})
"""

UNRESOLVABLE_AGENCY_CODES_SQL = f"""
WITH {ROSTER_DAILY_CTE}
SELECT analyst_id, advisor_id, agency_code, agency_id
FROM roster_daily
WHERE agency_id IS NULL OR NOT regexp_full_match(agency_id, '[0-9]+')
"""

MULTI_AGENCY_ADVISORS_SQL = f"""
SELECT advisor_id, count(*) AS agency_count, list_sort(list(agency_id)) AS agencies
FROM (
  SELECT DISTINCT {LOGIN} AS advisor_id, {RESOLVED_AGENCY} AS agency_id
  FROM analysts a
  WHERE upper(rtrim(a.status)) = 'A'
)
WHERE agency_id IS NOT NULL
GROUP BY advisor_id
HAVING count(*) >= 2
"""

LOGIN_NORMALIZATION_COLLISIONS_SQL = """
SELECT upper(rtrim(user_id)) AS advisor_id, count(*) AS spelling_count,
       list_sort(list(user_id)) AS spellings
FROM (SELECT user_id FROM analysts UNION SELECT user_id FROM users)
WHERE user_id IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
"""

DUPLICATE_STAFF_RECORDS_SQL = """
SELECT rtrim(national_id) AS national_id, count(*) AS copies
FROM staff GROUP BY 1 HAVING count(*) >= 2
"""
