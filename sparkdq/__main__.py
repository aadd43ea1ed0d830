"""Run one job: ``python -m sparkdq <module.job> <base_dir> [--output PATH] [--show N]``.

``<module.job>`` names a job of ``sparkdq.plans``, e.g. ``shop.not_null_checks`` or
``suite.data_quality_test_run``.  The result is written as Parquet to ``--output`` (or
shown).  Under ``spark-submit`` the cluster's own session settings apply; the
recommended SQL settings (UTC, AQE) are added on top.
"""

from __future__ import annotations

import argparse
import importlib

from sparkdq.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sparkdq", description=__doc__)
    parser.add_argument("job", help="module.function under sparkdq.plans")
    parser.add_argument("base_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be module.function, e.g. shop.not_null_checks")
    job = getattr(importlib.import_module(f"sparkdq.plans.{module_name}"), func_name)
    spark = build_session("sparkdq-" + func_name)
    result = job(spark, args.base_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
