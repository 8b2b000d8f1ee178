"""Even shards by fixed virtual slots.

A hash puts each record into one of thousands of slots, for good. A small versioned
table maps slots to shards. It is made from the bytes in each slot, and edited when
shards have grown apart or their number changes, so that few slots move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.batches import stored
from eventide.sources import read_latest, write_next_version

SLOTS = 4096


def slot_of(*keys: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record: it depends on ``keys`` alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame) -> DataFrame:
    """Records and bytes in each slot; one row a slot (slot, n, bytes)."""
    return records.groupBy("slot").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))


def map_slots(
    sizes: DataFrame,
    shards: int,
    previous: DataFrame | None = None,
) -> DataFrame:
    """The shard of each slot in ``sizes`` (slot, shard).

    With a ``previous`` map, a shard keeps its largest slots up to its even part of
    all bytes. The slots that are left go, largest first, to the shard that has fewest
    bytes. The table has a row a slot, however many records
    there are.
    """
    sizes = sizes.select("slot", "bytes")
    before = sizes.withColumn("shard", F.lit(None).cast("int"))
    if previous is not None:
        before = sizes.join(previous.select("slot", "shard"), "slot", "left")
    largest = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
    filled = F.sum("bytes").over(largest.rowsBetween(Window.unboundedPreceding, 0))
    stays = (F.col("shard") < shards) & (filled <= F.col("even"))
    even = sizes.agg((F.sum("bytes") / shards).alias("even"))
    placed = before.join(F.broadcast(even)).select(
        "slot", "bytes", F.when(stays, F.col("shard")).alias("shard")
    )
    gathered = placed.agg(
        F.array_sort(
            F.collect_list(
                F.when(F.col("shard").isNull(), F.struct((-F.col("bytes")).alias("less"), "slot"))
            )
        ).alias("loose"),
        F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("shard", "bytes"))).alias("kept"),
        F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("slot", "shard"))).alias("stay"),
    )
    start = f"""transform(sequence(0, {shards - 1}), s -> aggregate(
        filter(kept, k -> k.shard = s), 0L, (total, k) -> total + k.bytes))"""
    dealt = gathered.selectExpr(
        "stay",
        f"""aggregate(loose,
            named_struct('loads', {start}, 'made', cast(array() as array<struct<slot: int, shard: int>>)),
            (done, next) -> transform(
                array(cast(array_position(done.loads, array_min(done.loads)) - 1 as int)),
                least -> named_struct(
                    'loads', transform(done.loads, (x, i) -> if(i = least, x - next.less, x)),
                    'made', concat(done.made,
                                   array(named_struct('slot', next.slot, 'shard', least)))))[0]
        ).made as made""",
    )
    return dealt.select(F.inline(F.concat("stay", "made")))


def save_map(slot_map: DataFrame, folder: str) -> None:
    """Store ``slot_map`` as the next version of the map in ``folder``."""
    write_next_version(slot_map.sparkSession, slot_map, folder)


def load_map(spark, folder: str) -> DataFrame | None:
    """The newest version of the map in ``folder``, or None."""
    return read_latest(spark, folder, "slot int, shard int")


def place_records(records: DataFrame, sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add to ``records`` (with ``slot``) their ``shard`` and ``place`` in it.

    Places count from 0 without gaps. Each slot has a range of them, so records
    are ordered within slots only, and no task holds a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.join(slot_map, "slot").select(
        "slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_from")
    )
    order = [c for c in records.columns if c != "slot"]
    within = F.row_number().over(Window.partitionBy("slot").orderBy(*order))
    numbered = records.withColumn("_within", within)
    return numbered.join(ranges, "slot").withColumn(
        "place", F.col("_from") + F.col("_within") - 1
    ).drop("_from", "_within")


def shard_documents(docs: DataFrame, shards: int, map_folder: str, slots: int = SLOTS) -> DataFrame:
    """Deal out all rows of ``docs`` (doc_id, text) to ``shards`` shards of near equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text, 0 for null, plus 16), text_crc32,
    slot, shard and place. The map's next version is saved in ``map_folder``; it is made
    from the version before it, if there is one. An empty table saves no map.
    """
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    records = stored(
        records.withColumn("slot", slot_of("doc_id", "text_crc32", slots=slots)), "records"
    )
    sizes = stored(slot_bytes(records), "slots")
    if not sizes.isEmpty():
        save_map(map_slots(sizes, shards, load_map(docs.sparkSession, map_folder)), map_folder)
    slot_map = load_map(docs.sparkSession, map_folder)
    if slot_map is None:
        slot_map = docs.sparkSession.createDataFrame([], "slot int, shard int")
    return place_records(records, sizes, slot_map)
