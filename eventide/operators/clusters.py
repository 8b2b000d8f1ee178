"""Clusters of sensors with similar daily profiles, per sensor kind.

A sensor's profile is its mean window average at each time of day (the
four six-hour windows starting 00:00, 06:00, 12:00 and 18:00 UTC); a
missing slot takes the sensor's overall mean. Sensors of one kind are
grouped by k-means (Lloyd's iterations) run for all kinds at once with
DataFrame operations: each iteration compares every profile with the ``k``
centroids of its own kind and averages the members of each cluster. Profiles
(one row per sensor) are checkpointed, so readings are read once however many
iterations there are. They stay on the executors: only the centroids, ``k``
for each kind, pass through the driver.
Initial centroids are deterministic: the sensors at evenly spaced ranks of
their kind ordered by overall mean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from eventide.functions.timecols import SIX_HOURS_MS
from eventide.session import checkpoint_root

SLOT_COLUMNS = ["p00", "p06", "p12", "p18"]


def daily_profiles(window_stats: DataFrame, sensors: DataFrame) -> DataFrame:
    """``sensor_id, kind, p00, p06, p12, p18, mean`` from window statistics."""
    slot = (
        F.pmod(F.unix_micros("window_start"), F.lit(86_400_000_000)) / F.lit(SIX_HOURS_MS * 1000)
    ).cast("int")
    per_slot = window_stats.withColumn("slot", slot).groupBy("sensor_id").agg(
        *[F.avg(F.when(F.col("slot") == i, F.col("avg"))).alias(c) for i, c in enumerate(SLOT_COLUMNS)],
        F.avg("avg").alias("mean"),
    )
    filled = per_slot.select(
        "sensor_id", *[F.coalesce(c, "mean").alias(c) for c in SLOT_COLUMNS], "mean"
    )
    return filled.join(sensors.select("sensor_id", "kind"), "sensor_id").select(
        "sensor_id", "kind", *SLOT_COLUMNS, "mean"
    )


def _initial_centroids(points: DataFrame, group: str, features: list[str], k: int) -> DataFrame:
    by_mean = Window.partitionBy(group).orderBy(
        reduce(lambda a, b: a + b, [F.col(f) for f in features]), F.col("_id")
    )
    ranked = points.withColumn("_rank", F.row_number().over(by_mean) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(group))
    )
    kk = F.least(F.lit(int(k)), F.col("_n"))
    # Sensor at rank floor((c + 0.5) * n / kk) seeds cluster c.
    seeds = ranked.withColumn("cluster", F.explode(F.sequence(F.lit(0), kk - 1))).where(
        F.col("_rank") == F.floor((F.col("cluster") + F.lit(0.5)) * F.col("_n") / kk)
    )
    return seeds.select(group, "cluster", *features)


def _nearest(centroids: str, features: list[str]) -> Column:
    """Squared distance ``d2`` and number ``cluster`` of the nearest in a list of centroids."""
    d2 = lambda c: reduce(lambda a, b: a + b, [(F.col(f) - c[i]) ** 2 for i, f in enumerate(features)])
    return F.array_min(
        F.transform(centroids, lambda c, i: F.struct(d2(c).alias("d2"), i.alias("cluster")))
    )


def kmeans_by_group(
    points: DataFrame,
    id_col: str,
    group: str,
    features: list[str],
    k: int = 3,
    max_iterations: int = 100,
) -> DataFrame:
    """Assign every point a ``cluster`` (0..k-1 within its group) and ``distance``.

    Iterations end when no point changes its cluster. If that takes more than
    ``max_iterations``, a RuntimeError is raised instead of returning unsettled clusters.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    pts = points.withColumnRenamed(id_col, "_id").checkpoint()
    centroids: dict[object, list[list[float]]] = {}
    for seed in sorted(_initial_centroids(pts, group, features, k).collect(), key=lambda r: r["cluster"]):
        centroids.setdefault(seed[group], []).append([float(seed[f]) for f in features])
    places = ArrayType(ArrayType(DoubleType()))
    lists = StructType([pts.schema[group]]).add("_now", places).add("_before", places)
    before: dict[object, list[list[float]]] = {}
    for _ in range(max_iterations):
        known = spark.createDataFrame([(g, c, before.get(g)) for g, c in centroids.items()], lists)
        assigned = pts.join(F.broadcast(known), group).withColumns({
            "_best": _nearest("_now", features), "_was": _nearest("_before", features),
        }).withColumn("cluster", F.col("_best.cluster"))
        moved = assigned.groupBy(group, "cluster").agg(
            *[F.avg(f).alias(f) for f in features],
            F.count_if(~F.col("cluster").eqNullSafe(F.col("_was.cluster"))).alias("_moves"),
        ).collect()
        if not any(r["_moves"] for r in moved):
            distance = F.sqrt("_best.d2").alias("distance")
            return assigned.select(*pts.columns, "cluster", distance).withColumnRenamed("_id", id_col)
        # A cluster without members keeps its centroid.
        before, centroids = centroids, {g: list(c) for g, c in centroids.items()}
        for r in moved:
            centroids[r[group]][r["cluster"]] = [r[f] for f in features]
    raise RuntimeError(f"clusters still change after {max_iterations} iterations")


def sensor_profile_clusters(
    window_stats: DataFrame, sensors: DataFrame, k: int = 3, max_iterations: int = 100
) -> DataFrame:
    """Per sensor: its kind, cluster within the kind, distance to the cluster
    centre and its daily profile."""
    profiles = daily_profiles(window_stats, sensors)
    clustered = kmeans_by_group(profiles, "sensor_id", "kind", SLOT_COLUMNS, k, max_iterations)
    return clustered.select(
        "sensor_id", "kind", F.col("cluster").cast("int"), "distance", *SLOT_COLUMNS
    )
