"""The history of window statistics: what was known when, and what late readings changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import lateness, stats
from eventide.operators.prefix import arrival_block, prefix_aggregate

WINDOW = ["sensor_id", "window_start"]


def window_revisions(routed: DataFrame) -> DataFrame:
    """All versions of each closed window's statistics, with the time each was valid.

    ``routed`` are readings, in which landed copies may repeat. A window's on-time readings
    are its first version, from the arrival that closed it; each late reading makes another.
    On-time readings are summed up before versions are put in order, and many late ones of
    one window are spread over blocks of arrivals. A version meets the next one by its
    number, so no task needs all of a window.
    """
    windowed = lateness.assign_windows(routed)
    later = Window.partitionBy("sensor_id").orderBy(F.desc("window_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    closings = windowed.groupBy(*WINDOW).agg(F.min("received_at").alias("came")).select(
        *WINDOW, F.min("came").over(later).alias("valid_from")
    ).where("valid_from is not null")
    rows = lateness.classify_lateness(routed, deduplicate=True).where("window_closed")
    value = F.col("value")
    own = [value.cast("bigint").alias("sum"), value.alias("min"), value.alias("max"),
           F.lit(1).cast("bigint").alias("count")]
    late = rows.where("is_late").select(*WINDOW, F.col("received_at").alias("valid_from"), "msg_id", *own)
    first = stats.merge_partial_stats(lateness.on_time(rows).select(*WINDOW, *own), WINDOW)
    published = late.unionByName(
        first.join(closings, WINDOW).withColumn("msg_id", F.lit(None).cast("bigint"))
    )
    made = {
        "version": ("count", "count"), "all_sum": ("sum", "sum"), "all_min": ("min", "min"),
        "all_max": ("max", "max"), "all_count": ("sum", "count"),
    }
    versions = prefix_aggregate(
        published, WINDOW, arrival_block(F.col("valid_from")),
        [F.col("valid_from"), F.asc_nulls_first("msg_id")], made,
    ).withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
    # Each version also tells the one before it when that ended.
    of = lambda back, column: F.max(F.when(F.col("back") == back, F.col(column)))
    numbered = versions.groupBy(*WINDOW, (F.col("version") - F.col("back")).alias("version")).agg(
        of(0, "valid_from").alias("valid_from"), of(1, "valid_from").alias("valid_to"),
        *(of(0, f"all_{name}").alias(name) for name in ("sum", "min", "max", "count")),
    )
    return stats.with_avg(numbered.where("version > 0"))
