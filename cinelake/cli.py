"""Command line: run the full refresh or the gates and exit nonzero when a check fails.

    python -m cinelake.cli refresh RAW_DIR LAKE_DIR
    python -m cinelake.cli validate-marts LAKE_DIR
    python -m cinelake.cli gate LAKE_DIR
    python -m cinelake.cli check LAKE_DIR

The gates check the tables that the last refresh stored; ``check`` runs both.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cinelake.operators import quality
from cinelake.plans import marts


def _report(verdicts, label: str) -> bool:
    """Print every verdict and a passed/evaluated summary; True when all passed."""
    rows = verdicts.collect()
    for r in rows:
        print("  ".join("" if v is None else str(v) for v in r))
    passed = sum(1 for r in rows if r.success)
    print(f"{label}: {passed}/{len(rows)} passed")
    return passed == len(rows)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="cinelake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="ingest, build, assert, gate and export")
    refresh.add_argument("raw_dir")
    refresh.add_argument("lake_dir")
    for name in ("validate-marts", "gate", "check"):
        p = sub.add_parser(name)
        p.add_argument("lake_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cinelake-{args.command}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.command == "refresh":
        outcome = marts.refresh_all_layers(spark, args.raw_dir, args.lake_dir)
        outcome.tables.show(truncate=False)
        ok = _report(outcome.assertions, "assertions")
        if outcome.expectations is not None:
            ok = _report(outcome.expectations, "expectations") and ok
        if outcome.dashboard_path:
            print(f"dashboard data: {outcome.dashboard_path}")
        return 0 if outcome.ok and ok else 1
    marts.create_namespaces(spark, args.lake_dir)
    models = marts.stored_models(spark)
    if args.command == "check":
        return 0 if _report(marts.check_stored(models), "checks") else 1
    if args.command == "validate-marts":
        return 0 if _report(quality.validate_tables(models), "assertions") else 1
    return 0 if _report(quality.gate_engagement(models["movie_engagement"]), "expectations") else 1


if __name__ == "__main__":
    sys.exit(main())
