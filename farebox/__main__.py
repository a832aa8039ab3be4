"""Command line: ``python -m farebox <command> ...``.

Commands:
  land      --trips PATH --zones PATH --root DIR      land the inputs under a data root
  suite     --trips PATH --zones PATH --out DIR       run the four report jobs
  inventory --root DIR                                list the landed data files
  stream    --job NAME --source DIR --sink DIR --checkpoint DIR [--zones PATH] [--once]
            run a streaming job over trip files arriving in DIR; with --once it
            processes what has landed and stops, otherwise it runs until stopped
"""

from __future__ import annotations

import argparse

from farebox.session import build_session

STREAM_JOBS = [
    "revenue_by_borough",
    "avg_fare_by_zone",
    "max_tip_per_day",
    "hourly_pickups",
    "hourly_pickups_watermarked",
    "daily_borough_upsert",
    "long_trips_append",
    "dedupe_trips",
]


def start_stream(spark, job: str, source: str, sink: str, checkpoint: str, zones_path: str | None, once: bool, max_files: int = 1000):
    """Start one named streaming job; returns the running StreamingQuery."""
    from farebox.sources.tables import read_zone_lookup
    from farebox.streaming import jobs
    from farebox.streaming.source import trip_stream

    trips = trip_stream(spark, source, max_files)
    zones = read_zone_lookup(spark, zones_path) if zones_path else None
    if job in ("revenue_by_borough", "avg_fare_by_zone", "daily_borough_upsert") and zones is None:
        raise SystemExit(f"{job} needs --zones")
    upserts = {
        "revenue_by_borough": (lambda: jobs.revenue_by_borough_stream(trips, zones), ["Borough"]),
        "avg_fare_by_zone": (lambda: jobs.avg_fare_by_zone_stream(trips, zones), ["Zone", "Borough"]),
        "max_tip_per_day": (lambda: jobs.max_tip_per_day_stream(trips), ["trip_date"]),
        "hourly_pickups": (lambda: jobs.hourly_pickups_stream(trips), ["window_start", "PULocationID"]),
        "daily_borough_upsert": (lambda: jobs.daily_borough_revenue_stream(trips, zones), ["trip_date", "Borough"]),
    }
    appends = {
        "hourly_pickups_watermarked": lambda: jobs.hourly_pickups_watermarked_stream(trips),
        "long_trips_append": lambda: jobs.long_trips_stream(trips),
        "dedupe_trips": lambda: jobs.dedupe_stream(trips),
    }
    if job in upserts:
        build, keys = upserts[job]
        return jobs.start_upsert_job(spark, build(), keys, sink, checkpoint, job, available_now=once)
    return jobs.start_append_job(appends[job](), sink, checkpoint, job, available_now=once)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox")
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="land the trip file and the zone lookup under a data root")
    land.add_argument("--trips", required=True)
    land.add_argument("--zones", required=True)
    land.add_argument("--root", required=True)
    suite = sub.add_parser("suite", help="run the four report jobs")
    suite.add_argument("--trips", required=True)
    suite.add_argument("--zones", required=True)
    suite.add_argument("--out", required=True)
    inv = sub.add_parser("inventory", help="list the landed data files")
    inv.add_argument("--root", required=True)
    stream = sub.add_parser("stream", help="run a streaming job over arriving trip files")
    stream.add_argument("--job", required=True, choices=STREAM_JOBS)
    stream.add_argument("--source", required=True)
    stream.add_argument("--sink", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--zones")
    stream.add_argument("--max-files", type=int, default=1000)
    stream.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "land":
        from farebox.sources.storage import land_taxi_inputs
        from farebox.sources.tables import read_trip_records, read_zone_lookup

        trips = read_trip_records(spark, args.trips)
        zones = read_zone_lookup(spark, args.zones)
        land_taxi_inputs(spark, trips, zones, args.root, [args.trips, args.zones]).show(truncate=False)
    elif args.command == "suite":
        from farebox.plans.jobs import run_report_suite

        run_report_suite(spark, args.trips, args.zones, args.out).show(truncate=False)
    elif args.command == "inventory":
        from farebox.sources.storage import landed_file_inventory

        landed_file_inventory(spark, args.root).show(truncate=False)
    else:
        start_stream(spark, args.job, args.source, args.sink, args.checkpoint, args.zones, args.once, args.max_files).awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
