"""Source tables read with their declared schemas.

A declared column that is missing fails the read before anything is written;
a column of another type is cast to the declared type.  Columns beyond the
declared ones are ignored except the known optional ones (`loaded_at`,
`remarks`), which later jobs use when they exist.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.schemas import OPTIONAL_COLUMNS, SOURCE_SCHEMAS


class SchemaError(ValueError):
    """A source does not carry a declared column."""


def _by_lower(schema: T.StructType) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in schema.fields}


def schema_report(found: T.StructType, declared: T.StructType) -> list[tuple]:
    """(column, expected type, found type, status) per declared and per extra column.

    Names compare case-insensitively; status is ok, type_mismatch, missing or extra.
    """
    have = _by_lower(found)
    want = _by_lower(declared)
    rows = []
    for f in declared.fields:
        g = have.get(f.name.lower())
        if g is None:
            rows.append((f.name, f.dataType.simpleString(), None, "missing"))
        else:
            status = "ok" if g.dataType == f.dataType else "type_mismatch"
            rows.append((f.name, f.dataType.simpleString(), g.dataType.simpleString(), status))
    for g in found.fields:
        if g.name.lower() not in want:
            rows.append((g.name, None, g.dataType.simpleString(), "extra"))
    return rows


def conform(df: DataFrame, declared: T.StructType, optional: T.StructType | None = None,
            name: str = "source") -> DataFrame:
    """Select the declared columns in declared order with declared types.

    Raises SchemaError naming every missing declared column.
    """
    have = _by_lower(df.schema)
    missing = [f.name for f in declared.fields if f.name.lower() not in have]
    if missing:
        raise SchemaError(f"{name}: missing declared column(s) {', '.join(missing)}")
    cols = []
    for f in list(declared.fields) + list(optional.fields if optional else []):
        g = have.get(f.name.lower())
        if g is None:
            continue
        c = F.col(f"`{g.name}`")
        if g.dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_declared(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table and conform it to its declared schema."""
    raw = spark.read.format(fmt).load(path)
    return conform(raw, SOURCE_SCHEMAS[name], OPTIONAL_COLUMNS.get(name), name)


def scan_period(df: DataFrame, period: str, column: str = "period") -> DataFrame:
    """Rows of one 'yyyyMM' period; the literal comparison reaches the scan."""
    if not (isinstance(period, str) and len(period) == 6 and period.isdigit()
            and 1 <= int(period[4:]) <= 12):
        raise ValueError(f"period must be 'yyyyMM', got {period!r}")
    return df.where(F.col(column) == F.lit(period))


def register_views(sources: "Sources") -> None:
    """Expose the six sources as temporary views under their table names."""
    for name in SOURCE_SCHEMAS:
        getattr(sources, name).createOrReplaceTempView(name)


class Sources:
    """The six source tables as DataFrames, read on first use.

    Reading a table conforms it to its declared schema, so a missing declared
    column fails before any job runs.  `refreshed` reads the tables anew.
    """

    def __init__(self, loaders: dict, frames: dict | None = None):
        self._loaders = loaders
        self._given = dict(frames or {})
        self._frames = dict(self._given)

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    loans = property(lambda self: self._get("loans"))
    loan_balances = property(lambda self: self._get("loan_balances"))
    analysts = property(lambda self: self._get("analysts"))
    users = property(lambda self: self._get("users"))
    user_groups = property(lambda self: self._get("user_groups"))
    staff = property(lambda self: self._get("staff"))

    @classmethod
    def of(cls, **frames: DataFrame) -> "Sources":
        """Sources from ready DataFrames (all six tables)."""
        missing = [n for n in SOURCE_SCHEMAS if n not in frames]
        if missing:
            raise ValueError(f"missing source table(s): {', '.join(missing)}")
        return cls({}, frames)

    @classmethod
    def from_parquet(cls, spark: SparkSession, base_dir: str,
                     locations: dict[str, str] | None = None, prefetch: bool = True) -> "Sources":
        """Read `<base_dir>/<table>.parquet` for every table.

        `locations` overrides single tables, e.g. to point `loans` at a
        cleaned or canonical copy.  With `prefetch` the six schemas are read
        concurrently up front (footer reads dominate the cost of a small
        report); otherwise each table is read on first use.  A table that
        can't be read fails the report or load that uses it, not this call.
        """
        locations = locations or {}
        paths = {name: locations.get(name, f"{base_dir.rstrip('/')}/{name}.parquet")
                 for name in SOURCE_SCHEMAS}

        def loader(name):
            return lambda: read_declared(spark, paths[name], name)

        src = cls({name: loader(name) for name in SOURCE_SCHEMAS})
        if prefetch:
            with ThreadPoolExecutor(len(SOURCE_SCHEMAS)) as pool:
                reads = {name: pool.submit(src._loaders[name]) for name in SOURCE_SCHEMAS}
            src._frames.update({name: r.result() for name, r in reads.items() if r.exception() is None})
        return src

    @classmethod
    def from_tables(cls, spark: SparkSession, names: dict[str, str] | None = None) -> "Sources":
        """Read catalog tables (or views), conformed to the declared schemas."""
        names = names or {}

        def loader(n):
            return lambda: conform(spark.table(names.get(n, n)), SOURCE_SCHEMAS[n],
                                   OPTIONAL_COLUMNS.get(n), n)

        return cls({n: loader(n) for n in SOURCE_SCHEMAS})

    def replace(self, **frames: DataFrame) -> "Sources":
        """The same sources with some tables replaced."""
        out = Sources(self._loaders, {**self._given, **frames})
        out._frames = {**self._frames, **frames}
        return out

    def refreshed(self) -> "Sources":
        """The same sources with the files and rows that they have now."""
        return Sources(self._loaders, self._given)
