"""Expressions for codes, keys, dates and money.

Source codes (logins, agency codes, status, group names, products) arrive with
trailing spaces and mixed case; the business compares them after removing
trailing spaces and upper-casing.  Loan keys (account and note ids) are only
right-trimmed.  Everything here is a built-in expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendspark.policy import DEFAULT_AGENCY_RULES
from lendspark.schemas import MONEY_SUM

_DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Code as compared by the business: trailing spaces removed, upper case."""
    return F.upper(F.rtrim(_col(c)))


def norm_value(v: str | None) -> str | None:
    """The same normalisation for a literal policy value."""
    return None if v is None else v.rstrip(" ").upper()


def trim_key(c: Column | str) -> Column:
    """Loan key component (account or note id) without trailing spaces."""
    return F.rtrim(_col(c))


def resolve_agency(agency_code: Column | str, user_id: Column | str,
                   rules=DEFAULT_AGENCY_RULES) -> Column:
    """Reporting agency of an advisor from the home agency and login suffix.

    `rules` is an ordered sequence of (home agency, login suffix, result);
    per home agency the first matching suffix wins and an empty suffix is
    the fallback.  Unlisted (or NULL) home agencies are returned unchanged.
    """
    home = norm(agency_code)
    login = norm(user_id)
    by_home: dict[str, list[tuple[str, str]]] = {}
    for agency, suffix, result in rules:
        by_home.setdefault(norm_value(agency), []).append((suffix, result))
    outer = None
    for agency, branches in by_home.items():
        inner = None
        fallback = None
        for suffix, result in branches:
            if suffix == "":
                fallback = result
                break
            cond = login.endswith(F.lit(suffix))
            inner = F.when(cond, F.lit(result)) if inner is None else inner.when(cond, F.lit(result))
        if inner is None:
            inner_col = F.lit(fallback)
        else:
            inner_col = inner.otherwise(F.lit(fallback)) if fallback is not None else inner
        cond = home == F.lit(agency)
        outer = F.when(cond, inner_col) if outer is None else outer.when(cond, inner_col)
    return home if outer is None else outer.otherwise(home)


def is_digits(c: Column | str) -> Column:
    """True when the value is one or more ASCII digits."""
    return _col(c).rlike(_DIGITS)


def agency_number(agency_id: Column | str) -> Column:
    """Agency code as an integer ('06' -> 6), NULL when not all digits."""
    c = _col(agency_id)
    return F.when(is_digits(c), c.cast("int"))


def strict_agency_number(agency_id: Column | str) -> Column:
    """Agency code as an integer; NULL stays NULL and any other code fails the query."""
    c = _col(agency_id)
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(is_digits(c), c.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit("agency code is not a number: "), c))
                       .cast("int")))


def business_date(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def period_key(ts: Column | str) -> Column:
    """Month of a date or timestamp as 'yyyyMM'."""
    return F.date_format(_col(ts), "yyyyMM")


def day_bounds(ts: Column | str, first: dt.date, last: dt.date | None = None) -> Column:
    """Timestamp in [first 00:00, last+1 00:00): a range the scan can push down."""
    last = last or first
    start = F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{(last + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    c = _col(ts)
    return (c >= start) & (c < end)


def money_sum(c: Column | str) -> Column:
    """Exact sum of money, 0.00 when every value is NULL (or there are none)."""
    return F.coalesce(F.sum(_col(c)), F.lit(Decimal("0.00"))).cast(MONEY_SUM)
