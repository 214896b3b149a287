"""Reading the source tables."""

from lendspark.sources.tables import (
    SchemaError,
    Sources,
    read_declared,
    register_views,
    scan_period,
    schema_report,
)

__all__ = ["SchemaError", "Sources", "read_declared", "register_views", "scan_period",
           "schema_report"]
