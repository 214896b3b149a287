"""The eligible-advisor roster and reports about advisor assignments.

The roster is the join chain every report shares: an active advisor
assignment, its login record, the login's group (which must be the credit
group), minus excluded logins; the portfolio reports further require the
login's owner to be in the staff register.  Each roster row carries the
reporting agency derived from the home agency and the login suffix.

Joins are inner and nothing is de-duplicated: a login matching two login
records, or a person listed twice in the staff register, repeats the roster
row, and the repetition multiplies balances downstream on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions import is_digits, norm, norm_value, resolve_agency
from lendspark.functions.codes import agency_number
from lendspark.policy import DEFAULT_POLICY, Policy
from lendspark.sources import Sources


def _excluded(policy: Policy) -> list[str]:
    return [norm_value(v) for v in policy.excluded_logins]


def _assignments(analysts: DataFrame, policy: Policy) -> DataFrame:
    return analysts.select(
        "analyst_id",
        norm("user_id").alias("advisor_id"),
        resolve_agency("agency_code", "user_id", policy.agency_rules).alias("agency_id"),
        F.col("agency_code"),
        norm("status").alias("_status"),
    )


def _logins(users: DataFrame, user_groups: DataFrame, policy: Policy) -> DataFrame:
    credit = user_groups.where(norm("group_name") == F.lit(norm_value(policy.credit_group)))
    return (users.select(norm("user_id").alias("advisor_id"), "group_id", "national_id")
            .join(credit.select("group_id"), "group_id"))


def roster_daily(src: Sources, policy: Policy = DEFAULT_POLICY, *,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Eligible advisor assignments for the disbursement counts.

    Columns analyst_id, advisor_id (normalised login), agency_id (reporting
    agency) plus any of `agency_code`, `national_id` named in `keep`.
    """
    a = _assignments(src.analysts, policy)
    excluded = _excluded(policy)
    a = a.where((F.col("_status") == F.lit(norm_value(policy.active_status)))
                & F.col("advisor_id").isNotNull())
    if excluded:
        a = a.where(~F.col("advisor_id").isin(excluded))
    r = a.join(_logins(src.users, src.user_groups, policy), "advisor_id")
    return r.select("analyst_id", "advisor_id", "agency_id", *keep)


def roster_portfolio(src: Sources, policy: Policy = DEFAULT_POLICY, *,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """The daily roster restricted to logins whose owner is in the staff register.

    Inner join on the normalised national id: a person listed twice in the
    register repeats the roster row.
    """
    r = roster_daily(src, policy, keep=tuple(dict.fromkeys(("national_id",) + keep)))
    staff = src.staff.select(norm("national_id").alias("_nid"))
    r = r.join(staff, norm(r["national_id"]) == staff["_nid"])
    return r.select("analyst_id", "advisor_id", "agency_id", *keep)


def analyst_agency_resolution(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reporting agency and its number for every assignment, active or not."""
    return src.analysts.select(
        "analyst_id",
        norm("user_id").alias("advisor_id"),
        norm("agency_code").alias("home_agency"),
        resolve_agency("agency_code", "user_id", policy.agency_rules).alias("agency_id"),
    ).withColumn("agency_number", agency_number("agency_id"))


def advisors_missing_staff(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Advisors eligible for the daily count whose login owner is not in the staff register."""
    daily = roster_daily(src, policy, keep=("national_id",))
    portfolio = roster_portfolio(src, policy).select("analyst_id")
    return (daily.join(portfolio, "analyst_id", "left_anti")
            .select("analyst_id", "advisor_id", "agency_id", "national_id")
            .distinct())


def analysts_without_login(src: Sources) -> DataFrame:
    """Assignments whose normalised login matches no login record."""
    logins = src.users.select(norm("user_id").alias("_login"))
    return (src.analysts.join(logins, norm(src.analysts["user_id"]) == logins["_login"], "left_anti")
            .select("analyst_id", "user_id", "agency_code", "status"))


def unresolvable_agency_codes(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Roster rows whose reporting agency is NULL or not a number (they fail the daily load)."""
    r = roster_daily(src, policy, keep=("agency_code",))
    return (r.where(F.col("agency_id").isNull() | ~is_digits("agency_id"))
            .select("analyst_id", "advisor_id", "agency_code", "agency_id"))


def multi_agency_advisors(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Active logins resolving to two or more reporting agencies."""
    a = _assignments(src.analysts, policy)
    a = a.where((F.col("_status") == F.lit(norm_value(policy.active_status)))
                & F.col("agency_id").isNotNull() & F.col("advisor_id").isNotNull())
    return (a.groupBy("advisor_id")
            .agg(F.array_sort(F.collect_set("agency_id")).alias("agencies"))
            .withColumn("agency_count", F.size("agencies").cast("bigint"))
            .where(F.col("agency_count") >= 2)
            .select("advisor_id", "agency_count", "agencies"))


def login_normalization_collisions(src: Sources) -> DataFrame:
    """Normalised logins reached from two or more exact spellings across assignments and logins."""
    spellings = (src.analysts.select("user_id")
                 .unionByName(src.users.select("user_id"))
                 .where(F.col("user_id").isNotNull())
                 .distinct())
    return (spellings.groupBy(norm("user_id").alias("advisor_id"))
            .agg(F.array_sort(F.collect_list("user_id")).alias("spellings"))
            .withColumn("spelling_count", F.size("spellings").cast("bigint"))
            .where(F.col("spelling_count") >= 2)
            .select("advisor_id", "spelling_count", "spellings"))


def duplicate_staff_records(src: Sources) -> DataFrame:
    """People listed more than once in the staff register (national id right-trimmed)."""
    return (src.staff.groupBy(F.rtrim("national_id").alias("national_id"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


BROADCAST_ROWS = 1_000_000


def sent_if_small(assignments: DataFrame) -> DataFrame:
    """The rows, to be sent to every task if there are at most a million, which one small job counts."""
    small = assignments.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(assignments) if small else assignments


def agencies_per_analyst(roster: DataFrame) -> DataFrame:
    """`analyst_id`, `agency_id` and `times`, how often the assignment counts for the agency.

    For joins with rows of single loans.
    """
    return sent_if_small(roster.groupBy("analyst_id", "agency_id").agg(F.count(F.lit(1)).cast("int").alias("times")))
