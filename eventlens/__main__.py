"""Command line: run a job over a folder of tables and write its result.

    python -m eventlens list
    python -m eventlens run hot_items_report --tables DIR --out DIR [--set n=5] [--print]
    python -m eventlens stream sync_to_search_index --tables DIR --out DIR

``run`` writes the result as Parquet under ``--out`` (and, for jobs that
parse raw input, the malformed rows under ``--out``/quarantine); with
``--print`` each result row is also printed as one JSON record.  ``stream``
runs the streaming form over the files landed in ``--tables``, keeping its
checkpoint and state under ``--out`` so a later run resumes after the last
committed batch; with ``--every '1 second'`` it keeps running, one batch
per second, until stopped.  ``--master`` and ``--conf key=value`` configure Spark.
"""

from __future__ import annotations

import argparse
import sys

from eventlens.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def _pairs(items):
    out = {}
    for item in items or []:
        key, _, value = item.partition("=")
        out[key] = value
    return out


def _quarantine(spark, job, tables, out):
    from eventlens import sources
    from eventlens.sources.changes import unique_envelopes
    parsers = {
        "behavior": (sources.parse_behavior_lines, ["log_offset", "line"]),
        "access": (sources.parse_access_lines, ["log_offset", "line"]),
        "logins": (sources.parse_login_events, ["log_offset", "payload"]),
        "pages": (sources.parse_page_events, ["log_offset", "payload"]),
        "changes": (lambda df: sources.parse_change_envelopes(unique_envelopes(df)),
                    ["topic", "key", "value", "seq"]),
    }
    for table, kind in job.quarantine:
        parse, raw = parsers[kind]
        bad = sources.rejected(parse(sources.read_table(spark, tables, table)), raw)
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/{table}")


STREAMS = {
    "word_frequencies": ("eventlens.streaming.landing", "count_words"),
    "behavior_log_landing": ("eventlens.streaming.landing", "land_behavior_log"),
    "change_feed_landing": ("eventlens.streaming.landing", "land_change_feeds"),
    "sync_to_search_index": ("eventlens.streaming.sync", "sync_documents"),
    "sync_to_kv_hashes": ("eventlens.streaming.sync", "sync_hashes"),
    "order_leaderboard_changelog": ("eventlens.streaming.orders", "rename_following_board"),
    "live_order_counters": ("eventlens.streaming.orders", "count_live_orders"),
    "refreshing_lookup": ("eventlens.streaming.orders", "name_live_orders"),
    "login_failure_alerts": ("eventlens.streaming.patterns", "failure_alerts"),
    "bounce_alerts": ("eventlens.streaming.patterns", "detect_bounces"),
    "ordered_logins": ("eventlens.streaming.patterns", "release_logins"),
    "hot_items": ("eventlens.streaming.windows", "rank_items"),
    "hot_urls": ("eventlens.streaming.windows", "rank_urls"),
    "unique_visitors": ("eventlens.streaming.windows", "count_visitors"),
    "unique_visitors_early": ("eventlens.streaming.windows", "count_visitors_early"),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    for name in ("run", "stream"):
        p = sub.add_parser(name)
        p.add_argument("job")
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
        p.add_argument("--out", required=True, help="folder for results (and stream state)")
        p.add_argument("--set", action="append", help="job parameter name=value")
        p.add_argument("--master", default=None)
        p.add_argument("--conf", action="append", help="Spark setting key=value")
        p.add_argument("--print", action="store_true", help="also print each result row")
        p.add_argument("--every", default=None,
                       help="stream: trigger interval such as '1 second'; runs until stopped")
    args = parser.parse_args(argv)

    from eventlens.jobs import JOBS
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:32s} {job.summary} (reads {', '.join(job.reads)})")
        return 0

    spark = build_session(f"eventlens-{args.job}", args.master, _pairs(args.conf))
    params = {k: _value(v) for k, v in _pairs(args.set).items()}
    if args.command == "stream":
        import importlib
        from eventlens.streaming.runner import StreamDirs
        module, func = STREAMS[args.job]
        dirs = StreamDirs(args.out, every=getattr(args, "every", None))
        result = getattr(importlib.import_module(module), func)(spark, args.tables, dirs, **params)
    else:
        job = JOBS[args.job]
        result = job.run(spark, args.tables, **params)
        _quarantine(spark, job, args.tables, args.out)
    result.write.mode("overwrite").parquet(f"{args.out}/result")
    if args.print:
        from eventlens.operators.reports import print_rows
        print_rows(spark.read.parquet(f"{args.out}/result"), label=args.job)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
