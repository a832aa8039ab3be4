"""A trip table kept by pickup day, loaded month by month."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import trip_date
from farebox.sources.folders import exists, put_in_place


class TripStore:
    """Trips under ``<root>/days/month=.../trip_date=...``, each record once.

    A delivery covers one month and replaces all that the store had of it,
    days that it no longer has included; other months are not touched.
    Records dated outside the delivered month go to ``<root>/strays/month=...``,
    so a clock error never changes another month.  A load that was stopped is
    simply run again.  Replaced days stay under ``<root>/former`` until removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def load(self, trips: DataFrame, month: str) -> None:
        """Store a month's delivery (``month`` as ``2024-06``).

        Rows equal in every column, nulls included, are one record.  The records
        are written once and then moved in place.  Each day gets as many
        files as its size asks for, also if one day holds most records.
        """
        first = F.to_date(F.lit(f"{month}-01"))
        day = trip_date()
        records = trips.distinct().withColumns({"in_month": F.coalesce(day.between(first, F.last_day(first)), F.lit(False)), "trip_date": day})
        run = uuid.uuid4().hex[:12]
        incoming = f"{self.root}/incoming/{run}"
        records.hint("rebalance", "in_month", "trip_date").write.partitionBy("in_month", "trip_date").parquet(incoming)
        for table, part in (("days", "true"), ("strays", "false")):
            put_in_place(self.spark, f"{incoming}/in_month={part}", self._folder(table, month), f"{self.root}/former/{run}/{table}")

    def _folder(self, table: str, month: str) -> str:
        return f"{self.root}/{table}/month={month}"

    def _read(self, table: str, month: str | None) -> DataFrame | None:
        path = f"{self.root}/{table}" if month is None else self._folder(table, month)
        return self.spark.read.parquet(path).drop("month") if exists(self.spark, path) else None

    def days(self, month: str | None = None) -> DataFrame | None:
        """Stored trips with their trip_date, of one month or all; None if there are none.

        A filter on trip_date reads only the folders of those days.
        """
        return self._read("days", month)

    def strays(self, month: str | None = None) -> DataFrame | None:
        """Records dated outside the month that they were delivered for; None if there are none."""
        return self._read("strays", month)
