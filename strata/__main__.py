"""Command line: run the warehouse refresh or one named job.

    python -m strata refresh --feeds DIR --warehouse DIR --run-id ID [--strict]
    python -m strata job NAME --data DIR --out DIR [--state DIR]

``refresh`` loads the six CSV feeds under ``--feeds`` through bronze, silver,
the quality checks and gold into ``--warehouse``; rerunning with the same run
id resumes after the last published layer.  ``job`` runs one job of
``strata.plans.jobs`` on a folder of Parquet tables and writes its result as
Parquet to ``--out``.  Streams and merges of delivered feeds keep their progress
in ``--state``; run again with the same folder, they apply only what is new.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load feeds through all layers")
    refresh.add_argument("--feeds", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--run-id", required=True)
    refresh.add_argument("--as-of", default=dt.date.today().isoformat(), help="check date, by default today")
    refresh.add_argument("--catalog", help="prefix of catalog databases to publish the tables in")
    refresh.add_argument("--strict", action="store_true")
    job = sub.add_parser("job", help="run one named job")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--state", help="folder where a stream or merge keeps its progress")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    if args.command == "refresh":
        from strata.plans import loads

        result = loads.warehouse_refresh(
            spark,
            args.feeds,
            args.warehouse,
            args.run_id,
            as_of=dt.date.fromisoformat(args.as_of),
            strict=args.strict,
            catalog=args.catalog,
        )
        result.show(truncate=False)
    else:
        from strata.plans import jobs

        kept = {"state": args.state} if args.state else {}
        getattr(jobs, args.name)(spark, args.data, **kept).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
