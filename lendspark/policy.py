"""Business rules shared by every report, gathered in one immutable object."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Reporting-agency rule, applied to the normalised home agency code and login.
# Each entry is (home agency, login suffix, reporting agency); within one home
# agency the first matching suffix wins and the empty suffix is the fallback.
# Home agencies not listed keep their own code.
DEFAULT_AGENCY_RULES: tuple[tuple[str, str, str], ...] = (
    ("98", "10", "10"),
    ("98", "11", "11"),
    ("98", "12", "12"),
    ("98", "13", "13"),
    ("98", "6", "06"),
    ("98", "7", "07"),
    ("98", "", "98"),
    ("01", "9", "09"),
    ("01", "", "01"),
)

# Credit-group logins that are not real advisors (pools and desks).
DEFAULT_EXCLUDED_LOGINS: tuple[str, ...] = ("RECOVERYPOOL", "LEGALDESK7", "TRANSFERS6")

# Product codes never counted as production.
DEFAULT_EXCLUDED_PRODUCTS: tuple[str, ...] = ("52",)


@dataclass(frozen=True)
class Policy:
    """Eligibility, attribution and target constants.

    All code values are compared after removing trailing spaces and
    upper-casing, on both the data side and the policy side.
    """

    agency_rules: tuple[tuple[str, str, str], ...] = DEFAULT_AGENCY_RULES
    excluded_products: tuple[str, ...] = DEFAULT_EXCLUDED_PRODUCTS
    excluded_logins: tuple[str, ...] = DEFAULT_EXCLUDED_LOGINS
    active_status: str = "A"
    credit_group: str = "CREDITOS"
    arrears9_target: Decimal = Decimal("0.1000")
    arrears31_target: Decimal = Decimal("0.0200")


DEFAULT_POLICY = Policy()
