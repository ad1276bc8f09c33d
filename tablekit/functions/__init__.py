"""Column expressions used across jobs; all native Spark expressions."""

from tablekit.functions.scalar import (
    TIME_UNITS,
    numeric_type,
    run_timestamp,
    timestamp_add,
    typed_literal,
    version_id,
)

__all__ = ["TIME_UNITS", "numeric_type", "run_timestamp", "timestamp_add", "typed_literal", "version_id"]
