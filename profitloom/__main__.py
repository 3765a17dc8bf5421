"""Run one job over a folder of stored tables and write its result as Parquet.

    python -m profitloom store_dashboard /data/shop_tables /out/store_dashboard.parquet
"""

from __future__ import annotations

import argparse

from profitloom.plans import actions, batch, catalog, dashboard, feeds, history
from profitloom.session import build_session

MODULES = (dashboard, history, catalog, feeds, actions, batch)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None) or getattr(module, f"{name}_job", None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("out", help="output path (must not exist)")
    args = parser.parse_args()
    spark = build_session()
    find_job(args.job)(spark, args.root).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
