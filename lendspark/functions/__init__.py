"""Column expressions shared by the reports. All are built-in Spark functions."""

from lendspark.functions.codes import (
    agency_number,
    business_date,
    day_bounds,
    is_digits,
    money_sum,
    norm,
    norm_value,
    period_key,
    resolve_agency,
    strict_agency_number,
    trim_key,
)

__all__ = [
    "agency_number",
    "business_date",
    "day_bounds",
    "is_digits",
    "money_sum",
    "norm",
    "norm_value",
    "period_key",
    "resolve_agency",
    "strict_agency_number",
    "trim_key",
]
