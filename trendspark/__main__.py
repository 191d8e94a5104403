"""Run one job from the command line.

    python -m trendspark JOB DATA_DIR [--out OUT_DIR] [--master local[8]]

``JOB`` is the name of a job function in ``trendspark.plans`` (for example
``clean_trending_videos`` or ``detect_keyword_bursts``).  The result is
written as Parquet to ``OUT_DIR/JOB`` when ``--out`` is given, otherwise its
first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from trendspark.session import build_session

MODULES = ("videos", "keywords", "topic", "dumps", "streams", "models", "runbook")


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"trendspark.plans.{module}")
        fn = getattr(mod, name, None)
        if inspect.isfunction(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="trendspark")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args()
    spark = build_session(master=args.master)
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{args.job}")
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
