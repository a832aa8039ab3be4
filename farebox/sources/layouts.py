"""Reading trip files of several months whose layouts differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farebox.schema import TRIP_SCHEMA, TripSchemaError


def _exactly(value: Column, found: StructField, wanted: StructField) -> Column:
    """The value in the wanted type; one that does not fit stops the job with the column's name."""
    if found.dataType == wanted.dataType:
        return value
    cast = value.try_cast(wanted.dataType)
    fits = value.isNull() | F.coalesce(cast.try_cast(found.dataType) == value, F.lit(False))
    message = F.concat(F.lit(f"column {found.name}: "), value.cast("string"), F.lit(f" is no {wanted.dataType.simpleString()}"))
    return F.when(fits, cast).otherwise(F.raise_error(message).cast(wanted.dataType))


def in_layout(trips: DataFrame, layout: StructType = TRIP_SCHEMA) -> DataFrame:
    """trips with exactly the columns and types of ``layout``.

    Columns are matched by name, ignoring case, never by position.  One that
    is missing becomes null, and others are left out.  Values keep their exact
    worth: 1.0 passengers is 1, while 1.5 is an error that names the column.
    """
    columns = []
    for wanted in layout.fields:
        found = [f for f in trips.schema.fields if f.name.lower() == wanted.name.lower()]
        if len(found) > 1:
            raise TripSchemaError(f"trip file has several columns {[f.name for f in found]}")
        value = _exactly(F.col(f"`{found[0].name}`"), found[0], wanted) if found else F.lit(None).cast(wanted.dataType)
        columns.append(value.alias(wanted.name))
    return trips.select(*columns)


def read_deliveries(spark: SparkSession, paths: list[str], layout: StructType = TRIP_SCHEMA) -> DataFrame:
    """All rows of several trip files or folders as one table in one layout."""
    return reduce(DataFrame.union, [in_layout(spark.read.parquet(path), layout) for path in paths])
