"""Run one report or job from the command line.

    spark-submit --py-files eventide.zip eventide/__main__.py window_stats /data/tables --out /warehouse/ws
    python -m eventide history_replay_job /data/tables --out /warehouse/replay

Reports write their result as the next version of the table at ``--out``
(nothing there is overwritten); jobs write their own versioned tables into
``--out`` (a fresh folder under the checkpoint directory when
omitted). Master, memory and the checkpoint directory come from the usual
Spark configuration.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from eventide.plans import core, fleet, jobs, quality, series, upkeep
from eventide.session import apply_recommended_conf
from eventide.sources.sinks import write_next_version
from eventide.streaming import alerts, sensor_state
from eventide.streaming import jobs as stream_jobs

MODULES = (core, quality, fleet, jobs, upkeep, series, stream_jobs, alerts, sensor_state)


def _find(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                return fn
    raise SystemExit(f"unknown report or job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="report or job, e.g. window_stats or history_replay_job")
    parser.add_argument("tables", help="folder holding queue_messages.parquet, sensors.parquet, ...")
    parser.add_argument("--out", help="output folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"eventide-{args.name}").getOrCreate()
    apply_recommended_conf(spark)
    fn = _find(args.name)
    if "out_dir" in inspect.signature(fn).parameters:
        result = fn(spark, args.tables, out_dir=args.out)
    else:
        result = fn(spark, args.tables)
        if args.out:
            write_next_version(spark, result, args.out)
    if not args.out:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
