"""Command line: ``python -m crawlframe <job> --data DIR --out DIR``.

Jobs that write: ``batch`` (route and record one crawl batch), ``ingest``,
``snapshots``, ``fetch-list``, ``export``, ``records``, ``sessions``.
``query MODULE.FUNCTION`` (for example ``query log.outcome_by_host``) runs one
read-only job of ``crawlframe.plans`` or ``crawlframe.streaming.jobs`` and
writes its rows as Parquet.
"""

from __future__ import annotations

import argparse
import posixpath

from pyspark.sql import SparkSession

from crawlframe.plans import cache, history, log, pages, requests, routing, runs, sessions
from crawlframe.session import configure, ensure_checkpoint_dir
from crawlframe.streaming import jobs as streams

MODULES = {
    "cache": cache, "history": history, "log": log, "pages": pages, "requests": requests, "routing": routing,
    "sessions": sessions, "streams": streams,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crawlframe")
    parser.add_argument("job")
    parser.add_argument("name", nargs="?")
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder for outputs")
    parser.add_argument("--batch", help="batch id (default: derived from the batch)")
    parser.add_argument("--cut", default="2026-03-16T00:00:00Z", help="first instant of the new batch")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"crawlframe-{args.job}").getOrCreate())
    ensure_checkpoint_dir(spark)
    if args.job == "batch":
        runs.run_crawl_batch(spark, args.data, args.out, args.batch)
    elif args.job == "ingest":
        runs.run_ingest(spark, args.data, args.out)
    elif args.job == "snapshots":
        runs.run_snapshot_ingest(spark, args.data, args.out)
    elif args.job == "fetch-list":
        runs.run_fetch_list(spark, args.data, args.out, args.cut)
    elif args.job == "export":
        runs.run_export(spark, args.data, args.out)
    elif args.job == "records":
        runs.run_page_records(spark, args.data, args.out)
    elif args.job == "sessions":
        runs.run_sessions(spark, args.data, args.out, args.batch or "current")
    elif args.job == "query":
        module, _, func = (args.name or "").partition(".")
        job = getattr(MODULES.get(module), func, None)
        if job is None:
            parser.error(f"unknown query {args.name!r}")
        job(spark, args.data).write.mode("errorifexists").parquet(posixpath.join(args.out, func))
    else:
        parser.error(f"unknown job {args.job!r}")


if __name__ == "__main__":
    main()
