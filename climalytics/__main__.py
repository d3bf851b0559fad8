"""Command line: run one job over a data folder and print or store its result.

    python -m climalytics <job> --data DIR [--out DIR [--csv]] [--master local[8]]

``<job>`` is the name of a ``*_job`` function of the plans, models, feeds,
storage or streaming modules, without the suffix (for example
``yearly_extremes`` or ``kernel_forecast_day``).
"""

from __future__ import annotations

import argparse
import importlib

from climalytics.session import build_session
from climalytics.sources.sinks import write_csv

MODULES = [f"climalytics.{m}" for m in (
    "plans.climate", "plans.stations", "plans.forecast", "plans.bandwidths", "plans.series", "plans.network",
    "plans.revisions", "plans.heat_waves", "plans.screening", "plans.storage", "sources.feeds", "ml.kmeans", "ml.gmm", "ml.linear", "ml.neighbours",
    "ml.naive_bayes", "ml.evaluation", "streaming.jobs")]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(importlib.import_module(module), f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="climalytics")
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--csv", action="store_true",
                        help="with --out: one CSV file with a header instead of Parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    df = find_job(args.job)(spark, args.data)
    if args.out and args.csv:
        write_csv(df, args.out)
    elif args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
