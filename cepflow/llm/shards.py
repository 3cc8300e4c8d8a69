"""Balanced shards through fixed virtual slots.

Every record hashes into one of ``SLOTS`` virtual slots, which never changes.
A small versioned map gives each slot its shard.  To balance shards, or to
change their number, only that map is edited: as few slots as needed move, and
the records of all other slots stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
#: Bytes that a record takes besides its text.
OVERHEAD = 8


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32`` and ``virtual_slot``.  A null text
    has no bytes.  The slot comes from id and text, so that rows without an
    id spread too."""
    text = F.coalesce("text", F.lit(""))
    return (docs.withColumns({"size": F.octet_length(text).cast("long") + OVERHEAD,
                              "text_crc32": F.crc32(text.cast("binary"))})
            .withColumn("virtual_slot",
                        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOTS)).cast("int")))


def slot_loads(measured: DataFrame) -> DataFrame:
    """Bytes and rows of every virtual slot, empty ones included."""
    loads = measured.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"),
                                                 F.count("*").alias("rows"))
    slots = measured.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
    return slots.join(loads, "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def edit_slot_map(loads: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: (version, virtual_slot, shard, bytes, rows).

    A slot of ``previous`` keeps its shard while that shard exists and its
    slots, taken smallest first, stay within the mean; every other slot, largest
    first, goes to the shard with the fewest bytes so far.  All work here is on
    ``SLOTS`` rows, whatever the size of the data.
    """
    if previous is None:
        known = loads.withColumns({"old": F.lit(None).cast("int"), "version": F.lit(0)})
    else:
        known = loads.join(previous.select("virtual_slot", F.col("shard").alias("old"), "version"),
                           "virtual_slot")
    order = Window.partitionBy("old").orderBy("bytes", "virtual_slot")
    mean = F.sum("bytes").over(Window.partitionBy("version")) / F.lit(shards)
    known = known.withColumn("mean", mean).withColumn("before", F.sum("bytes").over(order))
    stays = F.coalesce((F.col("old") < shards) & (F.col("before") <= F.col("mean")), F.lit(False))
    slots = F.collect_list(F.struct(-F.col("bytes"), "virtual_slot", "bytes", "rows", "old", "stays"))
    whole = (known.withColumn("stays", stays)
             .groupBy((F.col("version") + 1).alias("version"))
             .agg(F.sort_array(slots).alias("slots")))
    kept = F.filter("slots", lambda s: s["stays"])
    moved = F.filter("slots", lambda s: ~s["stays"])

    def used(shard: Column) -> Column:
        return F.aggregate(F.filter(F.col("kept"), lambda s: s["old"] == shard),
                           F.lit(0).cast("long"), lambda total, s: total + s["bytes"])

    def place(state: Column, slot: Column) -> Column:
        lightest = state["loads"][0]
        grown = F.struct((lightest["bytes"] + slot["bytes"]).alias("bytes"),
                         lightest["shard"].alias("shard"))
        rest = F.slice(state["loads"], F.lit(2), F.lit(shards))
        return F.struct(F.sort_array(F.concat(rest, F.array(grown))).alias("loads"),
                        F.concat(state["picks"], F.array(lightest["shard"])).alias("picks"))

    first = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.struct(used(shard).alias("bytes"), shard.alias("shard"))))
    start = F.struct(first.alias("loads"), F.array().cast("array<int>").alias("picks"))
    placed = (whole.withColumns({"kept": kept, "moved": moved})
              .withColumn("picks", F.aggregate("moved", start, place, lambda s: s["picks"])))
    stay = F.transform("kept", lambda s: F.struct(
        s["virtual_slot"].alias("virtual_slot"), s["old"].alias("shard"),
        s["bytes"].alias("bytes"), s["rows"].alias("rows")))
    move = F.zip_with("moved", "picks", lambda s, shard: F.struct(
        s["virtual_slot"].alias("virtual_slot"), shard.alias("shard"),
        s["bytes"].alias("bytes"), s["rows"].alias("rows")))
    return placed.select("version", F.inline(F.concat(stay, move)))


def save_slot_map(slot_map: DataFrame, folder: str) -> None:
    """Add the map's version to the maps in ``folder``."""
    slot_map.coalesce(1).write.partitionBy("version").mode("append").parquet(folder)


def load_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The given version of the map in ``folder``, by default the newest."""
    maps = spark.read.parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version)


def assign_shards(measured: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``measured`` with ``shard`` and ``row_in_shard`` (gapless from 0).

    The map has ``SLOTS`` rows and is broadcast.  Rows are numbered within their
    virtual slot, after the rows of the shard's earlier slots, so that no task
    holds a whole shard.
    """
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
    slots = slot_map.select("virtual_slot", F.struct("shard", before.alias("rows_before")).alias("shard"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    own = [c for c in measured.columns if c not in ("shard", "row_in_shard")]
    return (measured.select(*own, F.row_number().over(within).cast("long").alias("row_in_shard"))
            .join(F.broadcast(slots), "virtual_slot")
            .select(*own, "shard.shard", (F.col("shard.rows_before") + F.col("row_in_shard") - 1).alias("row_in_shard")))


def shard_documents(docs: DataFrame, shards: int, map_folder: str) -> DataFrame:
    """All of ``docs`` with their shard, of near equal bytes.

    The slot map is written to ``map_folder`` as its next version, starting
    from the newest one there, if any.  Columns of ``docs`` named as the added
    ones (``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``row_in_shard``)
    are replaced.  Null ids and texts and repeated rows are records like any
    other; no rows give an empty result.
    """
    spark = docs.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(map_folder)
    exists = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    measured = measure(docs)
    previous = load_slot_map(spark, map_folder) if exists else None
    save_slot_map(edit_slot_map(slot_loads(measured), shards, previous), map_folder)
    return assign_shards(measured, load_slot_map(spark, map_folder))
