"""Run one job from the command line.

    python -m shoplens plans.interest:interest_bayes /data/shop
    python -m shoplens plans.features:customer_class_profile /data/shop --out /data/out/profiles

The job is named as ``module:function`` below ``shoplens``; it is called with
the session and the folder of source tables. The result is shown, or written
as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from shoplens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module:function below shoplens, e.g. plans.baskets:market_baskets")
    parser.add_argument("root", help="folder holding <table>.parquet source files")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", default="local[*]", help="Spark master for a local run")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"shoplens.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
