"""Column expressions shared by the reports: durations, days, zone keys, money."""

from farebox.functions.columns import (
    duration_minutes,
    iso_weekday,
    pickup_hour,
    to_money,
    trip_date,
    zone_key,
)

__all__ = [
    "duration_minutes",
    "iso_weekday",
    "pickup_hour",
    "to_money",
    "trip_date",
    "zone_key",
]
