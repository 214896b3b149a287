"""Runners of the read-only reports: each takes (spark, source_dir) and returns a DataFrame.

`source_dir` holds one Parquet file or folder per source table
(`<source_dir>/<table>.parquet`).  Defaults are the parameters the reports
are usually run with; every runner also accepts them as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import (
    arrears,
    canonical,
    disbursements as disb,
    estimates,
    grants,
    portfolio as pf,
    quality,
    risk,
    roster,
)
from lendspark.policy import DEFAULT_POLICY, Policy
from lendspark.schemas import EXTRA_SCHEMAS
from lendspark.sources import Sources
from lendspark.sources.tables import conform

DEFAULT_AS_OF = dt.date(2026, 7, 8)
DEFAULT_PERIOD = "202607"
DEFAULT_RISK_PERIOD = "202606"
DEFAULT_BACKFILL_DAYS = (dt.date(2026, 6, 15), dt.date(2026, 7, 31))
DEFAULT_BACKFILL_PERIODS = ("202601", "202607")


def load(spark: SparkSession, source_dir: str) -> Sources:
    return Sources.from_parquet(spark, source_dir)


# --- roster -----------------------------------------------------------------

def advisor_roster_daily(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return roster.roster_daily(load(spark, source_dir), policy)


def advisor_roster_portfolio(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return roster.roster_portfolio(load(spark, source_dir), policy)


def analyst_agency_resolution(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return roster.analyst_agency_resolution(load(spark, source_dir), policy)


def advisors_missing_staff(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return roster.advisors_missing_staff(load(spark, source_dir), policy)


def analysts_without_login(spark, source_dir) -> DataFrame:
    return roster.analysts_without_login(load(spark, source_dir))


def unresolvable_agency_codes(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return roster.unresolvable_agency_codes(load(spark, source_dir), policy)


def multi_agency_advisors(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return roster.multi_agency_advisors(load(spark, source_dir), policy)


def login_normalization_collisions(spark, source_dir) -> DataFrame:
    return roster.login_normalization_collisions(load(spark, source_dir))


def duplicate_staff_records(spark, source_dir) -> DataFrame:
    return roster.duplicate_staff_records(load(spark, source_dir))


# --- production ---------------------------------------------------------------

def loan_balance_match(spark, source_dir, period: str = DEFAULT_PERIOD) -> DataFrame:
    return disb.loan_balance_match(load(spark, source_dir), period)


def disbursement_detail(spark, source_dir, as_of=DEFAULT_AS_OF,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return disb.disbursement_detail(load(spark, source_dir), as_of, policy)


def daily_disbursements(spark, source_dir, as_of=DEFAULT_AS_OF,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return disb.daily_disbursements(load(spark, source_dir), as_of, policy)


def monthly_disbursements_by_agency(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return disb.monthly_disbursements_by_agency(load(spark, source_dir), policy)


def advisor_daily_disbursements(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return disb.advisor_daily_disbursements(load(spark, source_dir), policy)


def advisor_monthly_production(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return disb.advisor_monthly_production(load(spark, source_dir), policy)


def intraday_disbursements_asof(spark, source_dir, as_of=DEFAULT_AS_OF,
                                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return disb.intraday_disbursements_asof(load(spark, source_dir), as_of, policy)


def eligibility_exclusion_summary(spark, source_dir, as_of=DEFAULT_AS_OF,
                                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return disb.eligibility_exclusion_summary(load(spark, source_dir), as_of, policy)


def disbursements_by_product(spark, source_dir) -> DataFrame:
    return disb.disbursements_by_product(load(spark, source_dir))


def late_loan_arrivals(spark, source_dir) -> DataFrame:
    return disb.late_loan_arrivals(load(spark, source_dir))


def backfill_daily_totals(spark, source_dir, first=DEFAULT_BACKFILL_DAYS[0],
                          last=DEFAULT_BACKFILL_DAYS[1], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return disb.backfill_daily_disbursements(load(spark, source_dir), first, last, policy)


# --- portfolio ----------------------------------------------------------------

def portfolio_detail(spark, source_dir, period: str = DEFAULT_PERIOD,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return pf.portfolio_detail(load(spark, source_dir), period, policy)


def agency_portfolio(spark, source_dir, period: str = DEFAULT_PERIOD,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return pf.agency_portfolio(load(spark, source_dir), period, policy)


def advisor_portfolio(spark, source_dir, period: str = DEFAULT_PERIOD,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return pf.advisor_portfolio(load(spark, source_dir), period, policy)


def advisor_portfolio_load(spark, source_dir, period: str = DEFAULT_PERIOD,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return pf.advisor_portfolio_load(pf.advisor_portfolio(load(spark, source_dir), period, policy))


def agency_portfolio_history(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return pf.agency_portfolio_history(load(spark, source_dir), policy)


def advisor_portfolio_history(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return pf.advisor_portfolio_history(load(spark, source_dir), policy)


def portfolio_change_by_agency(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return pf.portfolio_change_by_agency(pf.agency_portfolio_history(load(spark, source_dir), policy))


def reconcile_advisor_agency_portfolio(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    src = load(spark, source_dir)
    return pf.reconcile_advisor_agency_portfolio(pf.agency_portfolio_history(src, policy),
                                                 pf.advisor_portfolio_history(src, policy))


def agency_monthly_scorecard(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    src = load(spark, source_dir)
    return pf.agency_monthly_scorecard(pf.agency_portfolio_history(src, policy),
                                       disb.monthly_disbursements_by_agency(src, policy), policy)


def advisor_monthly_scorecard(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    src = load(spark, source_dir)
    return pf.advisor_monthly_scorecard(pf.advisor_portfolio_history(src, policy),
                                        disb.advisor_monthly_production(src, policy))


def top_advisors_by_portfolio(spark, source_dir, period: str = DEFAULT_PERIOD, n: int = 5,
                              policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return pf.top_advisors_by_portfolio(pf.advisor_portfolio(load(spark, source_dir), period, policy), n)


def portfolio_exclusion_summary(spark, source_dir, period: str = DEFAULT_PERIOD,
                                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return pf.portfolio_exclusion_summary(load(spark, source_dir), period, policy)


def portfolio_by_product(spark, source_dir) -> DataFrame:
    return pf.portfolio_by_product(load(spark, source_dir))


# --- data quality -------------------------------------------------------------

def duplicate_loan_rows(spark, source_dir) -> DataFrame:
    return quality.duplicate_loan_rows(load(spark, source_dir).loans)


def conflicting_balance_keys(spark, source_dir) -> DataFrame:
    return quality.conflicting_balance_keys(load(spark, source_dir).loan_balances)


def orphan_balance_analysts(spark, source_dir) -> DataFrame:
    src = load(spark, source_dir)
    return quality.orphan_balance_analysts(src.loan_balances, src.analysts)


def loans_without_balance(spark, source_dir) -> DataFrame:
    src = load(spark, source_dir)
    return quality.loans_without_balance(src.loans, src.loan_balances)


def balances_without_loan(spark, source_dir) -> DataFrame:
    src = load(spark, source_dir)
    return quality.balances_without_loan(src.loans, src.loan_balances)


def validate_source_schemas(spark, source_dir) -> DataFrame:
    """Compare each table as stored (not conformed) with its declared schema."""
    frames = {name: spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
              for name in ("loans", "loan_balances", "analysts", "users", "user_groups", "staff")}
    return quality.validate_source_schemas(spark, frames)


# --- canonical views and newest rows ------------------------------------------

def latest_balance_per_loan(spark, source_dir) -> DataFrame:
    return canonical.latest_balance_per_loan(load(spark, source_dir).loan_balances)


def latest_loans(spark, source_dir, n: int = 100) -> DataFrame:
    return canonical.latest_loans(load(spark, source_dir).loans, n)


def latest_loans_per_account(spark, source_dir, n: int = 3) -> DataFrame:
    return canonical.latest_loans_per_account(load(spark, source_dir).loans, n)


# --- estimates ----------------------------------------------------------------

def approx_distinct_borrowers_by_agency(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return estimates.approx_distinct_borrowers_by_agency(load(spark, source_dir), policy)


def approx_loan_amount_quantiles(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return estimates.approx_loan_amount_quantiles(load(spark, source_dir), policy)


def sample_loans_for_review(spark, source_dir, as_of=DEFAULT_AS_OF, n: int = 5,
                            seed: int | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return estimates.sample_loans_for_review(load(spark, source_dir), as_of, n, seed, policy)


def forecast_daily_disbursements(spark, source_dir, history_end=None,
                                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return estimates.forecast_daily_disbursements(load(spark, source_dir), policy, history_end)


def suggest_monthly_targets(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return estimates.suggest_monthly_targets(
        load(spark, source_dir), read_extra(spark, source_dir, "loan_arrears"), policy)


# --- further production and portfolio views -----------------------------------

def month_to_date_disbursements(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return disb.month_to_date_disbursements(load(spark, source_dir), policy)


def portfolio_runoff_by_cohort(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return pf.portfolio_runoff_by_cohort(load(spark, source_dir), policy)


def advisor_portfolio_share(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    src = load(spark, source_dir)
    return pf.advisor_portfolio_share(pf.advisor_portfolio_history(src, policy),
                                      pf.agency_portfolio_history(src, policy))


def agency_advisor_productivity(spark, source_dir, period: str = DEFAULT_PERIOD,
                                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return disb.agency_advisor_productivity(load(spark, source_dir), period, policy)


def new_and_returning_borrowers(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return disb.new_and_returning_borrowers(load(spark, source_dir), policy)


def portfolio_movement_by_agency(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return pf.portfolio_movement_by_agency(load(spark, source_dir), policy)


# --- arrears, grants and targets --------------------------------------------------

def read_extra(spark, source_dir, name: str) -> DataFrame:
    """A source table that only some reports need."""
    return conform(spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet"), EXTRA_SCHEMAS[name], name=name)


def agency_arrears_rates(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return arrears.agency_arrears_rates(load(spark, source_dir), read_extra(spark, source_dir, "loan_arrears"), policy)


def arrears_roll_rates(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return arrears.arrears_roll_rates(load(spark, source_dir), read_extra(spark, source_dir, "loan_arrears"), policy)


def arrears_by_grant_month(spark, source_dir, last_period: str = DEFAULT_PERIOD,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return arrears.arrears_by_grant_month(
        load(spark, source_dir), read_extra(spark, source_dir, "loan_grants"),
        read_extra(spark, source_dir, "loan_arrears"), last_period, policy)


def rank_arrears_risk(spark, source_dir, period: str = DEFAULT_RISK_PERIOD) -> DataFrame:
    return risk.rank_arrears_risk(load(spark, source_dir), read_extra(spark, source_dir, "loan_arrears"), period)


def reconcile_granted_production(spark, source_dir, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return grants.reconcile_granted_production(
        load(spark, source_dir), read_extra(spark, source_dir, "loan_grants"), policy)


def recovery_pool_by_origin(spark, source_dir, policy: Policy = DEFAULT_POLICY,
                            pool: str = grants.RECOVERY_POOL) -> DataFrame:
    return grants.recovery_pool_by_origin(
        load(spark, source_dir), read_extra(spark, source_dir, "loan_grants"), policy, pool)
