"""Run an eventlens job by name.

    python -m eventlens list
    python -m eventlens run sales_summary --root /data/shop --param minutes=1440 --show 20
    python -m eventlens run hourly_sales_by_category --root /data/shop --out /out/hourly
    python -m eventlens send --root /data/shop --kafka host:9092 --checkpoints /shared/ckpt
    python -m eventlens ingest --records /landing --root /data/shop --checkpoints /shared/ckpt --available-now

Parameters are passed as key=value; integers and decimals are converted, other
values (such as ISO instants for as_of) are passed as text. With --out the
result is written as Parquet, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from eventlens.jobs import batch_jobs


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the tables")
    run.add_argument("--param", action="append", default=[], help="key=value, repeatable")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", default=None, help="Spark master when no session exists")
    ing = sub.add_parser("ingest", help="run the five streaming queries into the tables")
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--records", help="folder receiving raw record Parquet files")
    src.add_argument("--kafka", help="Kafka bootstrap servers")
    ing.add_argument("--root", help="folder holding the tables; not needed with --jdbc-url")
    ing.add_argument("--checkpoints", required=True, help="shared folder for the query checkpoints")
    ing.add_argument("--available-now", action="store_true", help="process what is available, then stop")
    ing.add_argument("--max-files-per-trigger", type=int, default=None)
    ing.add_argument("--window", default="1 minute", help="rollup window length")
    ing.add_argument("--watermark", default="2 minutes", help="watermark delay on event time")
    ing.add_argument("--trigger", default=None, help="time between micro-batches, such as '30 seconds'")
    ing.add_argument("--topics", default=None, help="Kafka topics, separated by commas")
    ing.add_argument("--max-offsets-per-trigger", type=int, default=None, help="Kafka messages a micro-batch takes at most")
    ing.add_argument("--horizon-days", type=int, default=None,
                     help="look for stored event ids only this many days around a batch")
    ing.add_argument("--jdbc-url", default=None, help="deliver to this database instead of the table folder")
    ing.add_argument("--jdbc-property", action="append", default=[], help="key=value, repeatable")
    ing.add_argument("--master", default=None, help="Spark master when no session exists")
    send = sub.add_parser("send", help="send the stored events to their Kafka topics")
    send.add_argument("--root", required=True, help="folder holding the tables")
    send.add_argument("--kafka", required=True, help="Kafka bootstrap servers")
    send.add_argument("--checkpoints", help="send only events stored since the last call with this folder")
    send.add_argument("--master", default=None, help="Spark master when no session exists")
    args = parser.parse_args(argv)

    if args.command == "send":
        from eventlens.plans.publish import send_events
        from eventlens.session import build_session
        from eventlens.sources.kafka import write_kafka

        spark = build_session(args.master, app="eventlens-send", checkpoint_dir=args.checkpoints)
        send_events(spark, args.root, lambda m: write_kafka(m, args.kafka), args.checkpoints).show(truncate=False)
        return 0

    if args.command == "ingest":
        from eventlens.config import TOPICS
        from eventlens.session import build_session
        from eventlens.sources.kafka import read_kafka
        from eventlens.sources.records import stream_records
        from eventlens.streaming.ingest import run_jdbc_pipeline, run_pipeline

        spark = build_session(args.master, app="eventlens-ingest", checkpoint_dir=args.checkpoints)
        if args.kafka:
            topics = args.topics.split(",") if args.topics else TOPICS
            records = read_kafka(spark, args.kafka, topics, max_offsets_per_trigger=args.max_offsets_per_trigger)
        else:
            records = stream_records(spark, args.records, max_files_per_trigger=args.max_files_per_trigger)
        options = {"trigger": "availableNow" if args.available_now else args.trigger, "window": args.window,
                   "delay": args.watermark, "replay": not args.kafka}
        if args.jdbc_url:
            properties = dict(p.split("=", 1) for p in args.jdbc_property)
            run_jdbc_pipeline(spark, records, args.jdbc_url, properties, args.checkpoints, **options)
        elif args.root:
            run_pipeline(spark, records, args.root, args.checkpoints, horizon_days=args.horizon_days, **options)
        else:
            parser.error("ingest needs --root or --jdbc-url")
        return 0

    jobs = batch_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `list`")
    params = {}
    for item in args.param:
        key, sep, val = item.partition("=")
        if not sep:
            parser.error(f"--param needs key=value, got {item!r}")
        params[key] = _value(val)

    from eventlens.session import build_session

    spark = build_session(args.master, app=f"eventlens-{args.job}")
    df = jobs[args.job](spark, args.root, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
