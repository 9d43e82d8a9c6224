"""Run one warehouse job from the command line.

    python -m goldleaf JOB SOURCE_DIR [--show N] [--output PATH] [--master URL]

JOB is a function name of ``goldleaf.jobs`` (``python -m goldleaf --list``
prints them). The result is shown, or written as Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from goldleaf import jobs
from goldleaf.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="goldleaf", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    if not args.source_dir:
        parser.error("SOURCE_DIR is required")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
