"""A small hand-made lending data set where every excluded row has one reason.

All rows are invented for the tests.  As-of day 2026-07-08, period 202607,
excluded login BLOCKED6; groups (1, CREDITOS) and (2, OTHER).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from lendspark.policy import Policy
from lendspark.schemas import SOURCE_SCHEMAS
from lendspark.sources import Sources

AS_OF = dt.date(2026, 7, 8)
PERIOD = "202607"
POLICY = Policy(excluded_logins=("BLOCKED6",))

# analyst_id, user_id, agency_code, status, group_id, national_id, in staff
ADVISORS = [
    (1, "AA10", "98", "A", 1, "N1", True),
    (2, "BB16", "98", "A", 1, "N2", True),
    (3, "CC9", "01", "A", 1, "N3", True),
    (4, "DD1", "01", "A", 1, "N4", True),
    (5, "DD1", "02", "A", 1, "N4", True),
    (6, "EE8", "98", "A", 1, "N5", False),
    (7, "FF7", "98", "I", 1, "N6", True),
    (8, "GG2", "02", "A", 2, "N7", True),
    (9, "BLOCKED6", "98", "A", 1, "N8", True),
    (10, "HH3", "03", "A", 1, "N9", True),
]


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def D(s: str | None) -> Decimal | None:
    return None if s is None else Decimal(s)


# note_id, granted_at, amount, product_code
LOANS = [
    ("1", "2026-07-08 00:00:00", "1000.10", "10"),
    ("2", "2026-07-08 23:59:59", "2000.20", "10"),
    ("3", "2026-07-08 10:00:00", "500.00", "52"),
    ("4", "2026-07-08 10:00:00", "700.00", None),
    ("5", "2026-07-08 10:00:00", "300.00", "10"),
    ("6", "2026-07-07 23:59:59", "400.00", "10"),
    ("7", "2026-07-08 10:00:00", "600.00", "10"),
    ("8", "2026-07-08 10:00:00", "800.00", "10"),
    ("9", "2026-07-08 10:00:00", "900.00", "10"),
    ("10", "2026-07-08 10:00:00", "110.00", "10"),
    ("11", "2026-07-08 10:00:00", "120.00", "10"),
    ("12", "2026-07-08 10:00:00", None, "10"),
    ("13", "2026-07-08 10:00:00", "130.00", "10"),
    ("14", "2026-07-08 10:00:00", "140.00", "10"),
]

# note_id, granted_at, period, analyst_id, balance
BALANCES = [
    ("1", "2026-07-08 00:00:00", "202607", 1, "1000.10"),
    ("2", "2026-07-08 23:59:59", "202607", 1, "1500.00"),
    ("3", "2026-07-08 10:00:00", "202607", 2, "500.00"),
    ("4", "2026-07-08 10:00:00", "202607", 2, "700.00"),
    ("5", "2026-07-08 10:00:00", "202607", 3, "0.00"),
    ("6", "2026-07-07 23:59:59", "202607", 4, "400.00"),
    ("6", "2026-07-07 23:59:59", "202608", 4, "-50.00"),
    ("7", "2026-07-08 10:00:00", "202607", 5, "600.00"),
    ("7", "2026-07-08 10:00:00", "202608", 5, "550.00"),
    ("8", "2026-07-08 10:00:00", "202607", 6, "800.00"),
    ("9", "2026-07-08 10:00:00", "202607", 7, "900.00"),
    ("10", "2026-07-08 10:00:00", "202607", 8, "110.00"),
    ("11", "2026-07-08 10:00:00", "202607", 9, "120.00"),
    ("12", "2026-07-08 10:00:00", "202607", 10, None),
    ("13", "2026-07-08 11:00:00", "202607", 3, "130.00"),
]


def build(spark: SparkSession, advisors=ADVISORS, loans=LOANS, balances=BALANCES,
          extra_staff: tuple[str, ...] = ()) -> Sources:
    analysts = [(a, u, ag, st) for a, u, ag, st, _, _, _ in advisors]
    users = sorted({(u.rstrip().upper(), g, n) for _, u, _, _, g, n, _ in advisors})
    staff = sorted({(n,) for *_, n, yes in advisors if yes}) + [(n,) for n in extra_staff]
    groups = [(1, "CREDITOS"), (2, "OTHER")]
    loan_rows = [("C1", ts(g), n, D(a), p) for n, g, a, p in loans]
    bal_rows = [("C1", ts(g), n, per, an, D(b)) for n, g, per, an, b in balances]
    s = SOURCE_SCHEMAS
    return Sources.of(
        loans=spark.createDataFrame(loan_rows, s["loans"]),
        loan_balances=spark.createDataFrame(bal_rows, s["loan_balances"]),
        analysts=spark.createDataFrame(analysts, s["analysts"]),
        users=spark.createDataFrame(users, s["users"]),
        user_groups=spark.createDataFrame(groups, s["user_groups"]),
        staff=spark.createDataFrame(staff, s["staff"]),
    )


def rows(df, *cols):
    """Selected columns of every row, sorted with NULL first."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is not None, v) for v in t))
