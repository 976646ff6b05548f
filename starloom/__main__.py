"""Run one job from the command line.

    python -m starloom plans.music.reports.top_songs_by_listeners /data/inputs
    python -m starloom plans.arrivals.cleaning.clean_airports /data/inputs --out /data/clean/airports

The job is named by its module path below ``starloom`` and its function; it
receives the session and the input folder. Without ``--out`` the first rows
are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from starloom.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starloom", description="Run one starloom job.")
    parser.add_argument("job", help="module path and function, such as plans.music.reports.top_artists")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]", help="Spark master (ignored when a session exists)")
    parser.add_argument("--checkpoint-dir", help="shared folder for outputs and lineage cuts")
    args = parser.parse_args(argv)

    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"starloom.{module}"), name)
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
