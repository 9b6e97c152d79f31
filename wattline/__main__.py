"""Command line: run a report, a stored job or a stream.

    python -m wattline report device_liveness --tables /data/metering \
        --out /warehouse/reports/liveness --as-of "2026-04-01 00:00"
    python -m wattline nightly --tables /data/metering --out /warehouse/daily_energy
    python -m wattline close --tables /data/metering --out /warehouse/close/2026-03
    python -m wattline ingest --raw /landing/batch --tables /data/metering \
        --out /warehouse/readings --quarantine /warehouse/quarantine
    python -m wattline stream alerts --landing /landing/readings \
        --out /warehouse/alerts --checkpoint /checkpoints/alerts --delay "3 days"

On a cluster, ship the package and submit this file:
``spark-submit --py-files wattline.zip wattline/__main__.py report ...``.
Reports are written as Parquet to ``--out`` (or shown when it is omitted).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wattline.plans import exchange, jobs, run
from wattline.session import build_session
from wattline.sources.tables import load_tables

REPORTS = {
    name: fn for name, fn in vars(run).items()
    if inspect.isfunction(fn) and fn.__module__ == run.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]
    and name != "daily_energy_table"
}


def _report(spark, args) -> None:
    fn = REPORTS[args.name]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "as_of" in params and args.as_of:
        kwargs["as_of"] = args.as_of
    if "period" in params and (args.start or args.end):
        kwargs["period"] = (args.start, args.end)
    if "daily" in params and args.daily:
        kwargs["daily"] = args.daily
    for first, last in (("start", "stop"), ("first_day", "last_day")):
        if first in params and last in params:
            if not (args.start and args.end):
                raise SystemExit(f"{args.name} needs --start and --end (both inclusive)")
            kwargs[first], kwargs[last] = args.start, args.end
    df = fn(spark, args.tables, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


def _stream(spark, args) -> None:
    from wattline.streaming import alerts, daily_energy, ingest, outages, status

    common = {"available_now": not args.continuous}
    if args.kind == "alerts":
        alerts.stream_generate_alerts(spark, args.landing, args.out, args.checkpoint,
                                      delay=args.delay, **common)
    elif args.kind == "thresholds":
        alerts.stream_threshold_alerts(spark, args.landing, args.out, args.checkpoint, **common)
    elif args.kind == "drops":
        alerts.stream_sudden_drop(spark, args.landing, args.out, args.checkpoint,
                                  delay=args.delay, **common)
    elif args.kind == "status":
        channels = load_tables(spark, args.tables, ["channels"])["channels"]
        status.stream_device_status(spark, args.landing, channels, args.out, args.checkpoint, **common)
    elif args.kind == "daily":
        daily_energy.incremental_daily_energy(spark, args.landing, args.store, args.out,
                                              args.checkpoint, **common)
    elif args.kind == "outages":
        channels = load_tables(spark, args.tables, ["channels"])["channels"]
        outages.stream_device_outages(spark, args.landing, channels, args.out, args.checkpoint,
                                      delay=args.delay, **common)
    elif args.kind == "ingest":
        channels = load_tables(spark, args.tables, ["channels"])["channels"]
        ingest.stream_ingest_readings(spark, args.landing, channels, args.out, args.quarantine,
                                      args.checkpoint, **common)
    if args.continuous:
        spark.streams.awaitAnyTermination()


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="wattline", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="run one report")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--tables", required=True, help="folder of <table>.parquet tables")
    r.add_argument("--out", help="write the result here as Parquet")
    r.add_argument("--as-of", help="time the report is taken at (wall clock)")
    r.add_argument("--start", help="period start, inclusive")
    r.add_argument("--end", help="period end, exclusive")
    r.add_argument("--daily", help="stored daily energy table to read instead of readings")
    r.add_argument("--rows", type=int, default=50)

    n = sub.add_parser("nightly", help="store the daily energy table")
    n.add_argument("--tables", required=True)
    n.add_argument("--out", required=True)

    c = sub.add_parser("close", help="month-end billing close")
    c.add_argument("--tables", required=True)
    c.add_argument("--out", required=True)

    i = sub.add_parser("ingest", help="load raw reading files")
    i.add_argument("--raw", required=True)
    i.add_argument("--tables", required=True, help="folder holding channels.parquet")
    i.add_argument("--out", required=True)
    i.add_argument("--quarantine", required=True)

    d = sub.add_parser("import", help="load a text dump of the metering database")
    d.add_argument("--dump", required=True, help="folder with one folder of files for each database table")
    d.add_argument("--out", required=True, help="folder of <table>.parquet tables to write")
    d.add_argument("--rejected", required=True, help="where lines that fit no row go")

    e = sub.add_parser("export", help="write results as load files of the metering database")
    e.add_argument("--tables", required=True)
    e.add_argument("--as-of", required=True, help="time of the device status (wall clock)")
    e.add_argument("--out", required=True)

    s = sub.add_parser("stream", help="run a stream over a landing folder")
    s.add_argument("kind", choices=["alerts", "thresholds", "drops", "status", "outages", "daily",
                                    "ingest"])
    s.add_argument("--landing", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--delay", default="3 days")
    s.add_argument("--store", help="reading store for the daily stream")
    s.add_argument("--tables", help="folder holding channels.parquet, for ingest, outages and status")
    s.add_argument("--quarantine", help="quarantine folder, for ingest")
    s.add_argument("--continuous", action="store_true",
                   help="keep running instead of processing what has landed and stopping")

    args = p.parse_args(argv)
    spark = build_session(app=f"wattline-{args.command}")
    if args.command == "report":
        _report(spark, args)
    elif args.command == "nightly":
        jobs.nightly_daily_energy(spark, args.tables, args.out)
    elif args.command == "close":
        jobs.monthly_billing_close(spark, args.tables, args.out)
    elif args.command == "ingest":
        channels = load_tables(spark, args.tables, ["channels"])["channels"]
        jobs.ingest_readings(spark, args.raw, channels, args.out, args.quarantine)
    elif args.command == "import":
        exchange.import_database_dump(spark, args.dump, args.out, args.rejected)
    elif args.command == "export":
        exchange.export_results(spark, args.tables, args.as_of, args.out)
    elif args.command == "stream":
        _stream(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
