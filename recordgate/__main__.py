"""Run one job from the command line and write its result.

    python -m recordgate plans.access.principal_visibility_report /data/platform --out /data/reports/visibility
    python -m recordgate plans.reports.top_rated_films /data/platform --show 10

The job is named by its module path under ``recordgate`` and its function;
it is called with the session and the folder of platform tables.  Without
``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from recordgate.session import build_session


def resolve(path: str):
    module, _, name = path.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as <module>.<function>, e.g. plans.access.visible_credits (got {path!r})")
    return getattr(importlib.import_module(f"recordgate.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m recordgate", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. plans.access.visible_credits")
    parser.add_argument("folder", help="folder holding the platform tables (<table>.parquet)")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    if args.master:
        spark = build_session(args.master)
    else:
        spark = build_session(master=None, shuffle_partitions=None)
    result = resolve(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
