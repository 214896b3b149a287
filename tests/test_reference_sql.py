"""Each report equals its reference SQL, run by DuckDB over the same Parquet files."""

import pytest

from lendspark.operators import arrears_sql as asql
from lendspark.operators import disbursements_sql as dsql
from lendspark.operators import grants_sql as gsql
from lendspark.operators import portfolio_sql as psql
from lendspark.operators import quality_sql as qsql
from lendspark.operators import roster_sql as rsql
from lendspark.plans import jobs, reports
from tests import oracle

CASES = {
    "advisor_roster_daily": (reports.advisor_roster_daily, rsql.ADVISOR_ROSTER_DAILY_SQL),
    "advisor_roster_portfolio": (reports.advisor_roster_portfolio, rsql.ADVISOR_ROSTER_PORTFOLIO_SQL),
    "analyst_agency_resolution": (reports.analyst_agency_resolution, rsql.ANALYST_AGENCY_RESOLUTION_SQL),
    "advisors_missing_staff": (reports.advisors_missing_staff, rsql.ADVISORS_MISSING_STAFF_SQL),
    "analysts_without_login": (reports.analysts_without_login, rsql.ANALYSTS_WITHOUT_LOGIN_SQL),
    "unresolvable_agency_codes": (reports.unresolvable_agency_codes, rsql.UNRESOLVABLE_AGENCY_CODES_SQL),
    "multi_agency_advisors": (reports.multi_agency_advisors, rsql.MULTI_AGENCY_ADVISORS_SQL),
    "login_normalization_collisions": (reports.login_normalization_collisions,
                                       rsql.LOGIN_NORMALIZATION_COLLISIONS_SQL),
    "duplicate_staff_records": (reports.duplicate_staff_records, rsql.DUPLICATE_STAFF_RECORDS_SQL),
    "loan_balance_match": (reports.loan_balance_match, dsql.LOAN_BALANCE_MATCH_SQL),
    "disbursement_detail": (reports.disbursement_detail, dsql.DISBURSEMENT_DETAIL_SQL),
    "daily_disbursements": (reports.daily_disbursements, dsql.DAILY_DISBURSEMENTS_SQL),
    "monthly_disbursements_by_agency": (reports.monthly_disbursements_by_agency,
                                        dsql.MONTHLY_DISBURSEMENTS_BY_AGENCY_SQL),
    "advisor_daily_disbursements": (reports.advisor_daily_disbursements,
                                    dsql.ADVISOR_DAILY_DISBURSEMENTS_SQL),
    "advisor_monthly_production": (reports.advisor_monthly_production,
                                   dsql.ADVISOR_MONTHLY_PRODUCTION_SQL),
    "intraday_disbursements_asof": (reports.intraday_disbursements_asof,
                                    dsql.INTRADAY_DISBURSEMENTS_ASOF_SQL),
    "eligibility_exclusion_summary": (reports.eligibility_exclusion_summary,
                                      dsql.ELIGIBILITY_EXCLUSION_SUMMARY_SQL),
    "disbursements_by_product": (reports.disbursements_by_product, dsql.DISBURSEMENTS_BY_PRODUCT_SQL),
    "late_loan_arrivals": (reports.late_loan_arrivals, dsql.LATE_LOAN_ARRIVALS_SQL),
    "portfolio_detail": (reports.portfolio_detail, psql.PORTFOLIO_DETAIL_SQL),
    "agency_portfolio": (reports.agency_portfolio, psql.AGENCY_PORTFOLIO_SQL),
    "advisor_portfolio": (reports.advisor_portfolio, psql.ADVISOR_PORTFOLIO_SQL),
    "advisor_portfolio_load": (reports.advisor_portfolio_load, psql.ADVISOR_PORTFOLIO_LOAD_SQL),
    "agency_portfolio_history": (reports.agency_portfolio_history, psql.AGENCY_PORTFOLIO_HISTORY_SQL),
    "advisor_portfolio_history": (reports.advisor_portfolio_history,
                                  psql.ADVISOR_PORTFOLIO_HISTORY_SQL),
    "portfolio_change_by_agency": (reports.portfolio_change_by_agency,
                                   psql.PORTFOLIO_CHANGE_BY_AGENCY_SQL),
    "reconcile_advisor_agency_portfolio": (reports.reconcile_advisor_agency_portfolio,
                                           psql.RECONCILE_ADVISOR_AGENCY_PORTFOLIO_SQL),
    "agency_monthly_scorecard": (reports.agency_monthly_scorecard, psql.AGENCY_MONTHLY_SCORECARD_SQL),
    "advisor_monthly_scorecard": (reports.advisor_monthly_scorecard,
                                  psql.ADVISOR_MONTHLY_SCORECARD_SQL),
    "top_advisors_by_portfolio": (reports.top_advisors_by_portfolio, psql.TOP_ADVISORS_BY_PORTFOLIO_SQL),
    "portfolio_exclusion_summary": (reports.portfolio_exclusion_summary,
                                    psql.PORTFOLIO_EXCLUSION_SUMMARY_SQL),
    "portfolio_by_product": (reports.portfolio_by_product, psql.PORTFOLIO_BY_PRODUCT_SQL),
    "duplicate_loan_rows": (reports.duplicate_loan_rows, qsql.DUPLICATE_LOAN_ROWS_SQL),
    "conflicting_balance_keys": (reports.conflicting_balance_keys, qsql.CONFLICTING_BALANCE_KEYS_SQL),
    "orphan_balance_analysts": (reports.orphan_balance_analysts, qsql.ORPHAN_BALANCE_ANALYSTS_SQL),
    "loans_without_balance": (reports.loans_without_balance, qsql.LOANS_WITHOUT_BALANCE_SQL),
    "balances_without_loan": (reports.balances_without_loan, qsql.BALANCES_WITHOUT_LOAN_SQL),
    "latest_balance_per_loan": (reports.latest_balance_per_loan, qsql.LATEST_BALANCE_PER_LOAN_SQL),
    "latest_loans": (reports.latest_loans, qsql.LATEST_LOANS_SQL),
    "latest_loans_per_account": (reports.latest_loans_per_account, qsql.LATEST_LOANS_PER_ACCOUNT_SQL),
    "extract_balance_period": (jobs.extract_balance_period, qsql.EXTRACT_BALANCE_PERIOD_SQL),
    "quarantine_invalid_loans": (jobs.quarantine_invalid_loans, qsql.QUARANTINE_INVALID_LOANS_SQL),
    "quarantine_invalid_balances": (jobs.quarantine_invalid_balances,
                                    qsql.QUARANTINE_INVALID_BALANCES_SQL),
    "dedup_loans": (jobs.dedup_loans, qsql.DEDUP_LOANS_SQL),
    "sync_daily_disbursements": (jobs.sync_daily_disbursements, dsql.DAILY_DISBURSEMENTS_SQL),
    "sync_agency_portfolio": (jobs.sync_agency_portfolio, psql.AGENCY_PORTFOLIO_SQL),
    "sync_advisor_portfolio": (jobs.sync_advisor_portfolio, psql.ADVISOR_PORTFOLIO_LOAD_SQL),
    "backfill_daily_disbursements": (jobs.backfill_daily_disbursements,
                                     dsql.BACKFILL_DAILY_DISBURSEMENTS_SQL),
    "backfill_portfolio_periods": (jobs.backfill_portfolio_periods,
                                   psql.BACKFILL_PORTFOLIO_PERIODS_SQL),
    "export_portfolio_jdbc": (jobs.export_portfolio_jdbc, psql.AGENCY_PORTFOLIO_SQL),
    "month_to_date_disbursements": (reports.month_to_date_disbursements,
                                    dsql.MONTH_TO_DATE_DISBURSEMENTS_SQL),
    "portfolio_runoff_by_cohort": (reports.portfolio_runoff_by_cohort,
                                   psql.PORTFOLIO_RUNOFF_BY_COHORT_SQL),
    "advisor_portfolio_share": (reports.advisor_portfolio_share, psql.ADVISOR_PORTFOLIO_SHARE_SQL),
    "approx_distinct_borrowers_by_agency": (reports.approx_distinct_borrowers_by_agency,
                                            dsql.APPROX_DISTINCT_BORROWERS_BY_AGENCY_SQL),
    "refresh_all_facts": (jobs.refresh_all_facts, psql.REFRESH_ALL_FACTS_SQL),
    "approx_loan_amount_quantiles": (reports.approx_loan_amount_quantiles,
                                     dsql.APPROX_LOAN_AMOUNT_QUANTILES_SQL),
    "agency_arrears_rates": (reports.agency_arrears_rates, asql.AGENCY_ARREARS_RATES_SQL),
    "arrears_roll_rates": (reports.arrears_roll_rates, asql.ARREARS_ROLL_RATES_SQL),
    "agency_advisor_productivity": (reports.agency_advisor_productivity,
                                    dsql.AGENCY_ADVISOR_PRODUCTIVITY_SQL),
    "new_and_returning_borrowers": (reports.new_and_returning_borrowers, dsql.NEW_AND_RETURNING_BORROWERS_SQL),
    "portfolio_movement_by_agency": (reports.portfolio_movement_by_agency, psql.PORTFOLIO_MOVEMENT_BY_AGENCY_SQL),
    "arrears_by_grant_month": (reports.arrears_by_grant_month, asql.ARREARS_BY_GRANT_MONTH_SQL),
    "reconcile_granted_production": (reports.reconcile_granted_production, gsql.RECONCILE_GRANTED_PRODUCTION_SQL),
    "recovery_pool_by_origin": (reports.recovery_pool_by_origin, gsql.RECOVERY_POOL_BY_ORIGIN_SQL),
    "track_monthly_targets": (jobs.track_monthly_targets, gsql.TRACK_MONTHLY_TARGETS_SQL),
    "validate_source_schemas": (reports.validate_source_schemas, qsql.VALIDATE_SOURCE_SCHEMAS_SQL),
}

# The dirty copy of the tables (NULLs, repeats, repeated keys) for the reports
# whose rules are most sensitive to them.
ODD = ["daily_disbursements", "agency_portfolio", "advisor_portfolio", "disbursement_detail",
       "portfolio_exclusion_summary", "eligibility_exclusion_summary", "conflicting_balance_keys",
       "duplicate_loan_rows", "duplicate_staff_records", "dedup_loans", "latest_balance_per_loan",
       "monthly_disbursements_by_agency", "login_normalization_collisions",
       "orphan_balance_analysts", "quarantine_invalid_loans", "quarantine_invalid_balances",
       "sync_daily_disbursements", "sync_agency_portfolio", "sync_advisor_portfolio",
       "backfill_daily_disbursements", "export_portfolio_jdbc", "refresh_all_facts",
       "approx_distinct_borrowers_by_agency", "month_to_date_disbursements",
       "latest_loans", "latest_loans_per_account", "balances_without_loan", "loans_without_balance",
       "approx_loan_amount_quantiles", "agency_arrears_rates", "arrears_roll_rates",
       "agency_advisor_productivity", "new_and_returning_borrowers", "portfolio_movement_by_agency",
       "arrears_by_grant_month", "reconcile_granted_production", "recovery_pool_by_origin",
       "track_monthly_targets"]


def _check(spark, name, source_dir):
    run, sql = CASES[name]
    got = oracle.rows_of_spark(run(spark, source_dir))
    want = oracle.rows_of_sql(oracle.duck(source_dir), sql)
    assert got == want, oracle.diff(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, name):
    _check(spark, name, oracle.data_dir("sf0.001"))


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, name):
    _check(spark, name, oracle.data_dir("odd"))
