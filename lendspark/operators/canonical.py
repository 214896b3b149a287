"""Latest-delivery-wins views of the loans and snapshots, and newest-row reports.

A loan is re-sent with corrections; a snapshot is reloaded with another
balance.  The canonical row of a key is the greatest by an explicit total
order, taken with `max` over a struct (NULL sorts lowest in struct
comparison), which Spark aggregates partially map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.operators.disbursements import LOAN_KEY, keyed_balances, keyed_loans

LOAN_VALUES = ["amount", "product_code", "loaded_at", "remarks"]
BALANCE_VALUES = ["period", "analyst_id", "balance", "loaded_at"]


def loan_preference() -> list[Column]:
    """Greatest loaded_at, then greatest amount, product code, remarks (NULL lowest)."""
    return [F.col("loaded_at"), F.col("amount"), F.col("product_code"), F.col("remarks")]


def snapshot_preference() -> list[Column]:
    """Greatest loaded_at, then greatest balance (NULL lowest), then least analyst id (NULL first)."""
    return [F.col("loaded_at"), F.col("balance"), F.col("analyst_id").isNull(),
            F.bitwise_not(F.col("analyst_id"))]


def latest_per_key(df: DataFrame, key: list[str], preference: list[Column],
                   values: list[str]) -> DataFrame:
    """One row per key: the values of the row greatest by `preference`."""
    pref = [p.alias(f"_p{i}") for i, p in enumerate(preference)]
    best = F.max(F.struct(*pref, *[F.col(v) for v in values])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{v}").alias(v) for v in values])


def dedup_loans(loans: DataFrame) -> DataFrame:
    """Canonical loans: one row per trimmed key, the latest delivery winning."""
    l = keyed_loans(loans, *LOAN_VALUES)
    out = latest_per_key(l, LOAN_KEY, loan_preference(), LOAN_VALUES)
    return out.select("account_id", "granted_at", "note_id", *LOAN_VALUES)


def canonical_snapshots(balances: DataFrame) -> DataFrame:
    """Canonical snapshots: one row per trimmed loan key and period."""
    b = keyed_balances(balances, *BALANCE_VALUES)
    values = ["analyst_id", "balance", "loaded_at"]
    out = latest_per_key(b, LOAN_KEY + ["period"], snapshot_preference(), values)
    return out.select("account_id", "granted_at", "note_id", "period", *values)


def latest_balance_per_loan(balances: DataFrame) -> DataFrame:
    """Most recent snapshot per loan: greatest period, then the snapshot preference."""
    b = keyed_balances(balances, *BALANCE_VALUES)
    pref = [F.col("period")] + snapshot_preference()
    out = latest_per_key(b, LOAN_KEY, pref, BALANCE_VALUES)
    return out.select("account_id", "granted_at", "note_id", "period", "analyst_id", "balance",
                      "loaded_at")


def _newest_first() -> list[Column]:
    return [F.col(c).desc() for c in ("granted_at", "note_id", "loaded_at", "account_id", "amount",
                                      "product_code", "remarks")]


def latest_loans(loans: DataFrame, n: int = 100) -> DataFrame:
    """The `n` newest distinct loans rows, ranked 1..n.

    A first pass over the grant times alone finds the n newest minutes with a
    loan.  Each holds one distinct row at least, so only rows from the oldest of
    them on are read whole; a table with fewer such minutes is read whole.
    Repeated copies collapse map-side, so neither a huge group of copies nor
    the table itself ever reaches one task or the driver.
    """
    cols = ["account_id", "granted_at", "note_id", "amount", "product_code", "loaded_at", "remarks"]
    window = loans.select(*cols)
    t = F.col("granted_at")
    minutes = (loans.where(t.isNotNull()).groupBy(F.to_date(t), F.hour(t), F.minute(t))
               .agg(F.min(t).alias("start")))
    newest = (minutes.orderBy(F.col("start").desc()).limit(n)
              .agg(F.count("*").alias("found"), F.min("start").alias("start")).first())
    if newest.start is not None and newest.found == n:
        window = window.where(t >= F.lit(newest.start.isoformat(sep=" ")).cast("timestamp_ntz"))
    w = Window.orderBy(*_newest_first())
    ranked = (window.distinct().orderBy(*_newest_first()).limit(n)
              .withColumn("rank", F.row_number().over(w)))
    return ranked.select(F.col("rank").cast("int"), "account_id", "granted_at", "note_id", "amount",
                         "product_code", "loaded_at")


def latest_loans_per_account(loans: DataFrame, n: int = 3) -> DataFrame:
    """Each account's `n` most recently granted distinct loan keys.

    Keys are reduced first (one shuffle on the full key), then ranked per
    account; row_number() <= n keeps only n keys per account in each task
    before the second shuffle, so a very large account stays cheap.
    """
    l = keyed_loans(loans, "amount", "product_code", "loaded_at")
    pref = [F.col("loaded_at"), F.col("amount"), F.col("product_code")]
    keys = latest_per_key(l, LOAN_KEY, pref, ["amount", "product_code"])
    w = Window.partitionBy("account_id").orderBy(F.col("granted_at").desc(), F.col("note_id").desc())
    return (keys.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("account_id", F.col("rank").cast("int"), "granted_at", "note_id", "amount",
                    "product_code"))


def keep_latest(df: DataFrame, n: int, order_by: list[Column], per: tuple[str, ...] = ()) -> DataFrame:
    """The first `n` rows by `order_by` (give a unique tie-breaker), overall or per key.

    Overall this is a per-task top-n merged once; per key, row_number() <= n
    is limited per task before the shuffle.
    """
    if not per:
        return df.orderBy(*order_by).limit(n)
    w = Window.partitionBy(*per).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
