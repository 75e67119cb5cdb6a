"""Command line for the live jobs.

    spark-submit --py-files ridewire.zip ridewire/plans/cli.py heatmap \\
        --bootstrap-servers broker:9092 --topic test --out-topic taxi-data \\
        --run-dir s3://bucket/ridewire/heatmap --window "1 second"

Broker, topics, durations and the run folder (checkpoint and sinks) are
parameters.  Without ``--bootstrap-servers`` the job reads captured
message files given by ``--files``.  ``--drain`` reads what is there and
stops; otherwise the job runs on a one-second trigger until stopped, and
restarting it with the same ``--run-dir`` resumes where it stopped.
"""

from __future__ import annotations

import argparse

from ridewire.plans import live
from ridewire.streaming import feeds
from ridewire.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ridewire", description="Run a live ride telemetry job.")
    p.add_argument(
        "job",
        choices=["heatmap", "rolling-revenue", "record-dump", "event-time-cells", "revenue-changelog",
                 "sessions", "fanout", "land-raw", "land-typed", "quarantine"],
    )
    p.add_argument("--bootstrap-servers")
    p.add_argument("--files", help="captured message files, when no broker is given")
    p.add_argument("--topic", default="test")
    p.add_argument("--out-topic")
    p.add_argument("--run-dir", required=True, help="shared folder for checkpoint and sinks")
    p.add_argument("--window")
    p.add_argument("--slide")
    p.add_argument("--watermark", help="lateness allowed by the event-time jobs")
    p.add_argument("--max-per-trigger", type=int, help="most offsets (or captured files) per micro-batch")
    p.add_argument("--group-id", help="consumer group of the Kafka source")
    p.add_argument("--starting-offsets", default="earliest", help="where a new checkpoint starts reading")
    p.add_argument("--timeout", default="45 seconds", help="session inactivity timeout")
    p.add_argument("--trigger", default="1 second")
    p.add_argument("--drain", action="store_true", help="read what is available, then stop")
    p.add_argument("--clock", choices=["message", "processing"], default="message",
                   help="arrival time of the heatmap and rolling revenue: broker timestamp or processing time")
    p.add_argument("--console", action="store_true", help="also print each trigger's rows")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"ridewire-{args.job}")
    source = live.TopicInput(
        args.topic, args.bootstrap_servers, args.files, args.max_per_trigger,
        args.group_id, args.starting_offsets)
    trigger = live.DRAIN if args.drain else {"processingTime": args.trigger}
    durations = {k: v for k, v in (("window", args.window), ("watermark", args.watermark)) if v}
    started = None
    also = feeds.print_rows if args.console else None
    if args.job == "heatmap":
        extra = {"out_topic": args.out_topic} if args.out_topic else {}
        if args.window:
            extra["window"] = args.window
        started = live.start_cell_heatmap_feed(
            spark, source, args.run_dir, trigger=trigger, clock=args.clock, also=also, **extra
        )
        queries = [started[0]]
    elif args.job == "rolling-revenue":
        extra = {"out_topic": args.out_topic} if args.out_topic else {}
        if args.window:
            extra["length"] = args.window
        if args.slide:
            extra["slide"] = args.slide
        started = live.start_rolling_revenue_feed(
            spark, source, args.run_dir, trigger=trigger, clock=args.clock, also=also, **extra
        )
        queries = [started[0]]
    elif args.job == "record-dump":
        started = live.start_valid_record_dump(spark, source, args.run_dir, trigger=trigger)
        queries = [started[0]]
    elif args.job == "event-time-cells":
        extra = {"out_topic": args.out_topic} if args.out_topic else {}
        started = live.start_event_time_cell_counts_feed(
            spark, source, args.run_dir, trigger=trigger, **extra, **durations
        )
        queries = [started[0]]
    elif args.job == "revenue-changelog":
        extra = {}
        if args.window:
            extra["length"] = args.window
        if args.slide:
            extra["slide"] = args.slide
        if args.watermark:
            extra["watermark"] = args.watermark
        started = live.start_revenue_update_changelog(spark, source, args.run_dir, trigger=trigger, **extra)
        queries = [started[0]]
    elif args.job == "sessions":
        started = live.start_ride_session_feed(spark, source, args.run_dir, args.timeout, trigger=trigger)
        queries = [started[0]]
    elif args.job == "fanout":
        queries = [q for q, _, _ in live.start_telemetry_fanout(spark, source, args.run_dir, trigger).values()]
    elif args.job == "quarantine":
        queries = [live.start_payload_quarantine(spark, source, args.run_dir, trigger)[0]]
    elif args.job == "land-raw":
        queries = [live.start_land_raw_messages(spark, source, args.run_dir, trigger)[0]]
    else:
        queries = [live.start_land_typed_points(spark, source, args.run_dir, trigger)[0]]
    if args.console and started is not None and args.job not in ("heatmap", "rolling-revenue"):
        mode = "append" if args.job == "record-dump" else "update"
        queries.append(feeds.start_console(started[2], f"{args.run_dir}/checkpoint-console", mode, trigger))
    for query in queries:
        query.awaitTermination()


if __name__ == "__main__":
    main()
