"""Run one job from the command line and write its result as Parquet.

    python -m pingpaths JOB TABLES_DIR OUTPUT_DIR [name=value ...]

JOB is the name of a job function in `pingpaths.plans` or `pingpaths.streaming.jobs`
(for example `batch_paths_rebuild` or `geojson_query`); `name=value` pairs are
passed as keyword arguments (plain integers are converted, `none` means None,
ids such as `020` stay strings).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pingpaths.plans import feed, lake, maps, movement, state, stored
from pingpaths.streaming import jobs as streams

MODULES = [lake, stored, state, feed, maps, movement, streams]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return fn
    raise SystemExit(f"no job named {name!r}")


def parse_value(text: str):
    """`none` is None; a plain integer such as `600` is an int; anything else,
    including ids with leading zeros such as `020`, stays a string."""
    if text.lower() == "none":
        return None
    if text.lstrip("-").isdigit() and str(int(text)) == text:
        return int(text)
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pingpaths", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("params", nargs="*", help="keyword arguments as name=value")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    kwargs = dict(p.split("=", 1) for p in args.params)
    spark = SparkSession.builder.appName(f"pingpaths-{args.job}").getOrCreate()
    df = job(spark, args.tables_dir, **{k: parse_value(v) for k, v in kwargs.items()})
    df.write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
