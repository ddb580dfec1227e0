"""Command line: ``python -m panelcast JOB DATA_DIR [--master local[*]] [--show N]``.

Runs one job from ``panelcast.plans.jobs`` on the tables in DATA_DIR. Stored
tables go under the session's workspace (``spark.panelcast.workspace``, else a
folder under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect
import logging

from panelcast.plans import jobs
from panelcast.session import build_session, workspace


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="panelcast", description="Run a panelcast job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the raw tables")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    spark = build_session(args.master, args.shuffle_partitions)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    result.show(args.show, truncate=False)
    print(f"workspace: {workspace(spark)}")
    spark.stop()


if __name__ == "__main__":
    main()
