"""Run one named job: ``python -m starlens JOB TABLES_DIR OUTPUT [--format parquet|csv|json]``.

The job's result is written to OUTPUT. Spark settings come from the environment as usual
(``spark-submit --conf`` or ``spark-defaults.conf``); ``spark.checkpoint.dir`` should name a
folder every executor can reach, since jobs write stage tables and stream state there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starlens import jobs
from starlens.session import build_session


def available_jobs() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "tables_dir"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starlens", description="Run a starlens job over a folder of tables.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = build_session()
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
