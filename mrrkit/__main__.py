"""Command line for scheduled runs: ``python -m mrrkit <command> <export folder>``.

Commands:

* ``build`` — store the six marts, replacing the last build;
* ``build-and-test`` — build, evaluate the 26 data rules, exit with status 1
  when any rule fails (the marts stay stored either way);
* ``refresh --since INSTANT`` — bring the stored marts up to date with order
  lines that landed since then, rewriting only the months they touch;
* ``kpis`` — build, then store the ten KPI results for reporting;
* ``report NAME`` — show one report of :mod:`mrrkit.plans.from_exports`.

The session comes from ``spark-submit`` (or a local one when run directly);
tables go under the session's warehouse directory.
"""

from __future__ import annotations

import argparse
import sys

from mrrkit.plans import build, from_exports
from mrrkit.session import ensure_checkpoint_dir, store_root
from mrrkit.sources.exports import Exports


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mrrkit")
    parser.add_argument("command", choices=["build", "build-and-test", "refresh", "kpis", "report"])
    parser.add_argument("folder", help="folder holding order_export, customer_export, product_export, subscription_export")
    parser.add_argument("name", nargs="?", help="report name for the report command")
    parser.add_argument("--as-of", default=build.REPORT_DATE, help="report date (default %(default)s)")
    parser.add_argument("--since", help="refresh: take in order lines loaded at or after this instant, such as 2024-07-01T00:00:00Z")
    parser.add_argument("--rows", type=int, default=50, help="rows to show for the report command")
    args = parser.parse_args(argv)
    if args.command == "refresh" and not args.since:
        parser.error("refresh needs --since")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"mrrkit {args.command}").getOrCreate()
    ensure_checkpoint_dir(spark)
    exports = Exports(spark, args.folder)
    store = f"{store_root(spark)}/marts"

    if args.command == "build":
        build.land_orders(exports, store)
        build.build_marts(exports, store, args.as_of).show()
        return 0
    if args.command == "build-and-test":
        status = 0
        try:
            build.build_and_test(exports, store, args.as_of)
        except build.RulesFailed as failed:
            print(failed, file=sys.stderr)
            status = 1
        build.read_quality_report(spark, store).show(30, truncate=False)
        return status
    if args.command == "refresh":
        build.refresh_marts(exports, args.since, store, args.as_of).show(args.rows)
        return 0
    if args.command == "kpis":
        build.build_marts(exports, store, args.as_of).collect()
        build.run_kpi_framework(spark, store).show()
        return 0
    job = getattr(from_exports, args.name or "", None)
    if job is None or args.name.startswith("_"):
        parser.error(f"unknown report: {args.name}")
    job(spark, args.folder).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
