"""Run one job from the command line.

    python -m spendlens cost_by_service /data/tables --set start=2025-11-01 --set end=2025-11-30
    python -m spendlens cost_anomalies catalog:billing_db --set as_of=2025-12-31 --output /shared/out/anomalies

Without ``--output`` the first rows are printed; with it the result is written
as Parquet (or CSV with ``--format csv``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from spendlens.plans import jobs
from spendlens.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)


def _coerce(value: str):
    if value.lower() in ("none", "null"):
        return None
    for kind in (int, float):
        try:
            return kind(value)
        except ValueError:
            pass
    return value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendlens", description="Run a spendlens job over a folder of tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder of <table>.parquet, or catalog:<database>")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job option")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    options = {}
    for item in args.set:
        name, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--set needs NAME=VALUE: {item}")
        # Dates and names stay text; numbers become numbers.
        options[name] = value if name in ("start", "end", "as_of", "service", "account", "client", "term",
                                          "range_name", "kind", "status", "region", "severity") else _coerce(value)
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.tables_dir, **options)
    if args.output:
        writer = df.write.mode("error")
        (writer.option("header", "true").csv(args.output) if args.format == "csv" else writer.parquet(args.output))
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
