"""Run one job from the command line, e.g. with spark-submit:

    spark-submit --py-files emporium.zip emporium/cli.py monthly_sales_trend \\
        /data/exports --output /data/reports/monthly_sales_trend

Without ``--output`` the result is printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from emporium.plans import catalog


def jobs() -> dict:
    """Job name -> function of (spark, source), from the catalogue."""
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(description="Run one emporium job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source", help="folder holding the raw exports ({table}.parquet)")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"emporium-{args.job}").getOrCreate()
    result = available[args.job](spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
