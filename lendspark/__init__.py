"""Loan production and portfolio analytics on Spark.

From raw loan, balance-snapshot and staff tables the package computes the
daily disbursements per reporting agency, the monthly opening portfolio per
agency and per advisor, data-quality reports over the raw extracts, and loads
the facts into reporting tables by replacing one day or one month at a time.

Layout:
    functions/  column expressions (code normalisation, agency resolution, keys)
    sources/    reading the source tables with their declared schemas, JDBC
    operators/  DataFrame -> DataFrame building blocks and reports
    plans/      jobs: slice-replacing loads, backfills, audits, query runners
    streaming/  Structured Streaming jobs that keep the facts current
"""

from lendspark.policy import Policy

__all__ = ["Policy"]
