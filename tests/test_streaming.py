"""Streams over files landed in arrival order end with the batch results,
also when stopped and restarted part-way."""

import os

from pyspark.sql import functions as F
from cepflow.plans.extracts import extract_postal_tables
from cepflow.plans.reports import postal_table
from cepflow.sources.tables import read_table
from cepflow.streaming import extracts, listing
from cepflow.streaming import lookups as stream_lookups
from conftest import data_root
from helpers import spark_rows


def land(df, order_col, target, slices):
    """Write ``df`` as consecutive landings in ``order_col`` order."""
    secs = F.unix_micros(order_col)
    lo, hi = df.agg(F.min(secs), F.max(secs)).first()
    span = hi - lo + 1
    sliced = df.withColumn("_s", F.least(F.lit(slices - 1),
                                         F.floor((secs - F.lit(lo)) * slices / F.lit(span))))
    paths = []
    for k in range(slices):
        path = f"{target}/landing-{k:04d}"
        sliced.where(F.col("_s") == k).drop("_s").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def folder():
    return os.path.join(data_root(), "sf0.01")


def test_file_arrivals_one_event_per_version(spark, tmp_folder):
    listed = read_table(spark, folder(), "storage_listing")
    land(listed, "listed_at", f"{tmp_folder}/in", 12)
    got = listing.file_arrivals(spark, f"{tmp_folder}/in/landing-*", f"{tmp_folder}/out",
                                f"{tmp_folder}/ckpt")
    first = F.min(F.struct("listed_at", (-F.col("length")).alias("neg")))
    want = (listed.groupBy("path", "modification_time").agg(first.alias("f"))
            .select("path", "modification_time", (-F.col("f.neg")).alias("length"),
                    F.col("f.listed_at").alias("first_listed_at")))
    assert spark_rows(got) == spark_rows(want)


def test_extract_stream_equals_batch_job(spark, tmp_folder):
    files = read_table(spark, folder(), "extract_files")
    land(files, "modification_time", f"{tmp_folder}/in", 5)
    got = extracts.extracts_to_postal_tables(spark, f"{tmp_folder}/in/landing-*",
                                             f"{tmp_folder}/out", f"{tmp_folder}/ckpt")
    assert spark_rows(got) == spark_rows(extract_postal_tables(spark, folder()))


def test_file_arrivals_restart_without_repeats(spark, tmp_folder):
    listed = read_table(spark, folder(), "storage_listing")
    src, out, ckpt = f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    cut = "2026-02-15"
    land(listed.where(F.col("listed_at") < cut), "listed_at", f"{src}/a", 6)
    listing.file_arrivals(spark, f"{src}/*/landing-*", out, ckpt)
    land(listed.where(F.col("listed_at") >= cut), "listed_at", f"{src}/b", 6)
    got = listing.file_arrivals(spark, f"{src}/*/landing-*", out, ckpt)
    assert got.count() == got.select("path", "modification_time").distinct().count()
    assert got.count() == listed.select("path", "modification_time").distinct().count()


def test_lookups_that_land_hours_late_are_kept_once(spark, tmp_folder):
    """Made-up lookups landing out of order over five files, with a restart."""
    def file(name, *rows):
        frame = spark.createDataFrame([(i, "01001000", f"2026-01-{day} 12:00:00", f"2026-01-{day} {hour}:00:00", "web")
                                       for i, day, hour in rows], "id long, cep string, asked string, got string, via string")
        frame.select(F.col("id").alias("lookup_id"), F.col("cep").alias("cep_text"), F.to_timestamp("asked").alias("requested_at"),
                     F.to_timestamp("got").alias("received_at"), F.col("via").alias("channel")).coalesce(1).write.parquet(f"{tmp_folder}/in/{name}")

    def run():
        return stream_lookups.dedup_lookups(spark, f"{tmp_folder}/in/*", f"{tmp_folder}/out", f"{tmp_folder}/ckpt")

    file("a", (1, "20", 20), (2, "20", 21))
    file("b", (3, "10", 13), (1, "20", 20))
    file("c", (4, "20", 14), (5, "02", 13), (5, "02", 13))
    assert sorted(r.lookup_id for r in run().collect()) == [1, 2, 3, 4, 5]
    file("d", (6, "01", 13), (3, "10", 13))
    file("e", (7, "20", 13), (2, "20", 21))
    assert sorted(r.lookup_id for r in run().collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_a_batch_of_many_tasks_writes_few_files_a_day(spark, tmp_folder):
    """Made-up lookups of two days, with shuffles that stay in eight parts."""
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        batch = spark.range(400).select(
            F.col("id").alias("lookup_id"), F.lit("01001000").alias("cep_text"),
            F.expr("timestamp'2026-01-05 12:00:00' + make_interval(0, 0, 0, id % 2)").cast("timestamp").alias("requested_at"),
            F.lit("2026-01-09 12:00:00").cast("timestamp").alias("received_at"), F.lit("web").alias("channel"))
        stream_lookups.write_new_lookups(f"{tmp_folder}/out", stream_lookups.LOOKUP_SCHEMA)(batch, 0)
    finally:
        spark.conf.set(coalesce, "true")
    written = stream_lookups.written_lookups(spark, f"{tmp_folder}/out", stream_lookups.LOOKUP_SCHEMA)
    assert written.count() == 400 and len(written.inputFiles()) == 2


def test_arrivals_need_no_state_between_batches(spark, tmp_folder):
    """Made-up listings: of rows listed at one time the longest counts, and a batch that
    is written again replaces its own events."""
    def listed(*rows):
        return spark.createDataFrame(rows, "path string, day string, length long, seen string").select(
            "path", F.to_timestamp("day").alias("modification_time"), "length", F.to_timestamp("seen").alias("listed_at"))

    write = listing.write_new_arrivals(f"{tmp_folder}/out")
    first = listed(("a", "2026-01-01", 1, "2026-01-03"), ("a", "2026-01-01", 2, "2026-01-03"), ("a", "2026-01-01", 9, "2026-01-04"))
    write(first, 0)
    for _ in range(2):
        write(listed(("a", "2026-01-01", 5, "2026-01-05"), ("a", "2026-01-02", 7, "2026-01-05")), 1)
    got = listing.written_arrivals(spark, f"{tmp_folder}/out").orderBy("modification_time").collect()
    assert [(r.path, r.length, r.first_listed_at.day) for r in got] == [("a", 2, 3), ("a", 7, 5)]


def made_up_lookups(spark, ids, day="2026-01-05"):
    return spark.createDataFrame([(i, "01001000", f"{day} 12:30:00", "web" if i % 2 else None) for i in ids], "id long, cep string, at string, via string").select(
        F.col("id").alias("lookup_id"), F.col("cep").alias("cep_text"), F.to_timestamp("at").alias("requested_at"),
        F.to_timestamp("at").alias("received_at"), F.col("via").alias("channel"))


def test_a_small_batch_needs_few_tasks(spark, tmp_folder):
    """Made-up lookups, with far more shuffle partitions than they need."""
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    spark.sparkContext.setJobGroup(tmp_folder, "small batches")
    try:
        write = stream_lookups.write_new_lookups(f"{tmp_folder}/out", stream_lookups.LOOKUP_SCHEMA)
        for batch_id in range(2):
            write(made_up_lookups(spark, range(batch_id, 9)), batch_id)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(tmp_folder) for s in tracker.getJobInfo(job).stageIds}
    assert 0 < sum(tracker.getStageInfo(s).numCompletedTasks for s in stages if tracker.getStageInfo(s)) < 500


def test_hourly_counts_keep_no_state_and_count_any_late_lookup(spark, tmp_folder):
    """Made-up lookups; the last file lands again and holds a lookup that is weeks late."""
    def run():
        found = stream_lookups.lookup_counts_hourly(spark, f"{tmp_folder}/in/*", f"{tmp_folder}/out", f"{tmp_folder}/ckpt")
        return {(r.window_start.day, r.channel): r.lookups for r in found.collect()}

    made_up_lookups(spark, range(5)).coalesce(1).write.parquet(f"{tmp_folder}/in/a")
    assert run() == {(5, None): 3, (5, "web"): 2}
    made_up_lookups(spark, range(3, 8), "2026-01-05").coalesce(1).write.parquet(f"{tmp_folder}/in/b")
    made_up_lookups(spark, [90], "2026-01-30").coalesce(1).write.parquet(f"{tmp_folder}/in/c")
    run()
    made_up_lookups(spark, [7, 11]).coalesce(1).write.parquet(f"{tmp_folder}/in/d")
    assert run() == {(5, None): 4, (5, "web"): 5, (30, None): 1}
    assert not os.path.exists(f"{tmp_folder}/ckpt/state")
