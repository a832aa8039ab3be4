"""Shared pieces of the DuckDB statements that state what each report returns.

The statements run over views named after the tables (trip_records,
taxi_zones, payment_types, rate_codes).  They are written independently of
the Spark plans and serve as their tests.
"""

# The zone lookup keyed by its id read as a number truncated to an integer.
ZONES_KEYED = """zones AS (
  SELECT TRY_CAST(TRUNC(TRY_CAST(LocationID AS DOUBLE)) AS INTEGER) AS zone_id,
         LocationID, Borough, Zone, service_zone
  FROM taxi_zones
)"""

# Whole minutes from pickup to dropoff, truncated toward zero.
DURATION_MINUTES = "date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime)"

TRIP_COLUMN_LIST = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee"
)
