"""Command-line runner: ``python -m tidewatch <job> <tables_dir> [--out DIR | --show N]``.

Runs one job over the tables in ``tables_dir`` and either writes its result
as Parquet to ``--out`` or prints the first rows.  Works the same under
``spark-submit``, where the cluster's settings (including the shared
checkpoint folder) come from the submit command.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans import assessments, briefs, feeds, geo, ledger, maintenance, reports, scores
from tidewatch.session import apply_recommended_conf

MODULES = (scores, reports, geo, feeds, ledger, briefs, maintenance, assessments)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plan modules that takes (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "tables_dir")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tidewatch", description="Run one undersea-cable risk job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    out = parser.add_mutually_exclusive_group()
    out.add_argument("--out", help="write the result as Parquet to this folder (replaced)")
    out.add_argument("--show", type=int, default=20, help="print this many rows (default 20)")
    args = parser.parse_args(argv)

    spark = apply_recommended_conf(SparkSession.builder.appName(f"tidewatch-{args.job}").getOrCreate())
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
