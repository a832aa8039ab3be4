"""Readers and writers: Parquet and CSV tables, overwrite sinks, landing and inventory."""

from farebox.sources.tables import (
    read_payment_types,
    read_rate_codes,
    read_trip_records,
    read_zone_lookup,
    table_path,
)

__all__ = ["read_payment_types", "read_rate_codes", "read_trip_records", "read_zone_lookup", "table_path"]
