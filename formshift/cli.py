"""Command line: list the jobs, or run one over an extract folder and write its result.

    python -m formshift list
    python -m formshift run migrate_auditor_header --source /data/extracts --out /data/target/auditor

``run`` writes Parquet to ``--out`` (which must not exist yet) and prints the
number of rows written, read back from storage.  ``--checkpoint-dir`` names
the shared folder for jobs that checkpoint or keep state; on a cluster it is
usually already set as ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from formshift.plans import (attachment_slots, children, documents, extension, fields, headers, ingest, labels, landed,
                             quarterly, reports, rollback, statement_levels, statements, steps, users, wells)
from formshift.session import build_session
from formshift.streaming import upserts

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that needs only an extract folder, by name."""
    modules = (headers, fields, extension, labels, statements, statement_levels, documents, attachment_slots, children,
               quarterly, wells, users, steps, reports, ingest, landed, rollback, upserts)
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "__dict__", {}):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            takes_folder = code is not None and code.co_varnames[:2] == ("spark", "source_dir")
            rest_defaulted = code is not None and code.co_argcount - 2 == len(getattr(fn, "__defaults__", None) or ())
            if (callable(fn) and takes_folder and rest_defaulted and fn.__module__ == module.__name__
                    and not name.startswith("_")):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="formshift")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder of <table>.parquet extracts")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job}; see 'list'")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    session = spark or build_session(f"formshift {args.job}", args.master, conf)
    if args.checkpoint_dir and spark is not None:
        spark.conf.set("spark.checkpoint.dir", args.checkpoint_dir)
    registry[args.job](session, args.source).write.mode("errorifexists").parquet(args.out)
    print(session.read.parquet(args.out).count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
