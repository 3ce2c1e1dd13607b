"""Command line: run one of the report jobs and write its outputs.

Example (local or under ``spark-submit``)::

    python -m tardy avg-delay-report --data /path/to/tables --out /path/to/output
    python -m tardy avg-delay-stream --data /path/to/feed/delay --out /path/to/output --end

A stream reads the text files that ``feed-lines`` writes, resumes from its checkpoint and stops when
it has read all files; ``--end`` first marks the feed as finished, which closes its last windows.
"""

from __future__ import annotations

import argparse
from functools import partial

from tardy.plans import (average_delay, csv_exports, feed, incident_table, metrics, reconcile,
                         stream_reports, top_reasons, versions)
from tardy.session import build_session
from tardy.streaming import jobs as streams
from tardy.streaming import archive, reports

JOBS = {
    "archive-feed": archive.run_archive,
    "avg-delay-report": average_delay.run_avg_delay_report,
    "top-reasons-report": top_reasons.run_top_reasons_report,
    "csv-reports": csv_exports.run_csv_reports,
    "csv-stream-reports": stream_reports.run_csv_to_stream_reports,
    "feed-lines": feed.run_feed_lines,
    "load-exports": incident_table.run_load_exports,
    "reconcile": reconcile.run_reconcile,
    "report-versions": versions.run_version_history,
    "throughput-export": metrics.run_throughput_series_export,
}
STREAMS = {
    "avg-delay-stream": (partial(streams.start_avg_delay_stream, text=True), "delay"),
    "top-reasons-stream": (partial(streams.start_top_reasons_stream, text=True), "reason"),
    "window-averages-stream": (reports.start_window_averages, "delay"),
    "window-rankings-stream": (reports.start_window_rankings, "reason"),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tardy", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, *STREAMS]))
    parser.add_argument("--data", required=True, help="folder of the Parquet input tables, or of the feed")
    parser.add_argument("--out", required=True, help="folder for the job's outputs, new unless a stream goes on")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--size", default="24 hours", help="window size of a stream")
    parser.add_argument("--checkpoint", default=None, help="checkpoint folder of a stream")
    parser.add_argument("--end", action="store_true", help="mark a stream's feed as finished")
    args = parser.parse_args(argv)
    spark = build_session(f"tardy-{args.job}", master=args.master)
    try:
        if args.job in JOBS:
            JOBS[args.job](spark, args.data, args.out)
            return
        start, stream = STREAMS[args.job]
        if args.end:
            streams.end_text_feed(spark, args.data, stream, args.size)
        start(spark, args.data, args.out, args.checkpoint, args.size).awaitTermination()
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
