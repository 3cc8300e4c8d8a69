"""Vectors, mixes, shards, archives, models and the pipeline.  All rows are made
up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cepflow.llm import mixing, quality, shards, toxicity, vectors, warc


def test_vector_links_and_groups(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rnd = np.random.default_rng(3)
    centres = rnd.standard_normal((12, 8))
    rows = [(c + rnd.standard_normal(8) * s).tolist() for c in centres for s in (0, 0, .05, .1, .2, .3, .4, .5)]
    rows += [None, [0.0] * 8, [math.nan] * 8, [math.inf] + [1.0] * 7, [None] + [1.0] * 7, [1.0], []]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, n_links int")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(table, 0.9).collect()}
    good = np.array(rows[:96], np.float32).astype(float)
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    near = good @ good.T >= 0.9
    group = np.arange(96)
    for _ in range(96):
        group = np.array([group[r].min() for r in near])
    assert [got[i].n_links for i in range(96)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(96)] == group.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(96, len(rows)))
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_other_lengths_hide_no_links(spark):
    rows = [[1.0, 2.0], [1.0, 2.1], [2.0, -1.0], [1.0] * 8, [1.0] * 7 + [1.1], [1.0] * 9]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = vectors.near_duplicate_vectors(table, 0.9).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in got] == [(1, 0), (1, 0), (0, 2), (1, 3), (1, 3), (0, 5)]


def test_vectors_are_not_shuffled_for_each_pair_of_blocks(spark, monkeypatch):
    plans = {}

    def noted(df, name, write=vectors.stored):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(vectors, "stored", noted)
    monkeypatch.setattr(vectors, "BLOCK", 10)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rnd = np.random.default_rng(3)
        rows = [(i, rnd.normal(size=8).tolist()) for i in range(200)]
        rows += [(200 + i, [2 * x for x in v]) for i, v in rows[:50]]
        got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.99).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert {r.vec_id: r.component_id for r in got if r.vec_id >= 200} == {200 + i: i for i in range(50)}
    assert "Exchange" not in plans["vector-links"]


def small_docs(spark, n=600):
    rnd = random.Random(5)
    rows = [(i, "w " * rnd.randrange(40) + "!" * rnd.randrange(3), rnd.choice(["b", "b", "b", "a", "é", None, ""]), "clash")
            for i in range(n)]
    rows += [(n, None, "a", "clash"), (None, "x y", "a", None), (None, "x y", "a", None), (n + 1, "", "empty", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_mix_meets_its_targets(spark):
    docs = small_docs(spark)
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == docs.count()
    sizes = got.groupby("source", dropna=False)["size"].sum()
    names = sorted([s for s in sizes.index if isinstance(s, str)], key=str.encode) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    size = {s: int(sizes[s] if s is not None else sizes[sizes.index.isna()].iloc[0]) for s in names}
    target, open_ = {s: 0.0 for s in names}, set(names)
    while True:  # share what full sources leave until none is above its limit
        left = 1.5 * sum(size.values()) - sum(target[s] for s in names if s not in open_)
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= 2 * size[s]}
        for s in full or open_:
            target[s] = 2.0 * size[s] if full else level * weight[s]
        if not full:
            break
        open_ -= full
    for s in names:
        part = got[got["source"].isna() if s is None else got["source"] == s]
        assert part["target"].tolist() == pytest.approx([target[s]] * len(part))
        assert abs(part["taken"].sum() - target[s]) <= 2
    assert (got["taken"] <= 2 * got["size"]).all()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert sorted(zip(got.doc_id.fillna(-1), got.taken)) == sorted(zip(again.doc_id.fillna(-1), again.taken))
    whole = mixing.mix_sources(docs, whole=True)
    assert whole.where("size > 0 AND taken % size != 0").count() == 0
    assert mixing.repeat_taken(whole).where("size > 0").agg(F.sum("size")).first()[0] == whole.agg(F.sum("taken")).first()[0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [[1000] * 20, [300, 100, 200], [300, 100]])
def test_sources_that_fill_up_together_share_all_words(spark, sizes):
    sized = spark.createDataFrame([(f"s{i:02}", n) for i, n in enumerate(sizes)], "source string, size long")
    targets = [r.target for r in mixing.source_targets(sized, 1.5, 2.0, (3, 1, 2)).orderBy("source").collect()]
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert all(t <= 2 * n for t, n in zip(targets, sizes))


def test_a_target_just_below_a_full_epoch_is_met(spark):
    docs = spark.range(10).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 10).alias("text"), F.lit("s").alias("source"))
    assert mixing.mix_sources(docs, share=1.997).agg(F.sum("taken")).first()[0] == 200


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w w w "), "id").alias("text"), F.lit("s").alias("source"))
    taken = mixing.mix_sources(docs, share=0.3, quality=F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.2))
    good, bad = (taken.where(f"doc_id % 2 = {k}").agg(F.sum("taken")).first()[0] for k in (0, 1))
    assert good > 3 * bad


@pytest.mark.parametrize("quality", [1e-6, 1.0, 1e6])
def test_no_range_of_draws_holds_much_of_a_source(spark, quality):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("w").alias("text"), F.lit("s").alias("source"))
    drawn = mixing.draws(docs, F.lit(quality))
    largest = drawn.groupBy(F.floor(F.log2("_draw") * mixing.RANGES)).count().agg(F.max("count")).first()[0]
    assert largest < 50
    assert mixing.mix_sources(docs, share=0.3, quality=F.lit(quality)).agg(F.sum("taken")).first()[0] == 6000


def test_shards_are_even_and_few_slots_move(spark, tmp_folder):
    docs = small_docs(spark)
    folder = f"{tmp_folder}/maps"
    first = shards.shard_documents(docs, 6, folder).toPandas()
    loads = first.groupby("shard")["size"].sum()
    assert len(first) == docs.count() and len(loads) == 6 and loads.max() - loads.min() <= first["size"].max()
    for _, part in first.groupby("shard"):
        assert sorted(part.row_in_shard) == list(range(len(part)))
    more = shards.shard_documents(docs, 7, folder).toPandas()
    moved = first.merge(more.drop_duplicates("virtual_slot"), on="virtual_slot")
    assert (moved.shard_x != moved.shard_y).mean() < 0.3
    loads = more.groupby("shard")["size"].sum()
    assert len(loads) == 7 and loads.max() - loads.min() <= 2 * more["size"].max()
    assert {r.version for r in spark.read.parquet(folder).select("version").distinct().collect()} == {1, 2}
    assert shards.shard_documents(docs.limit(0), 3, f"{tmp_folder}/none").count() == 0


def test_archives_give_back_what_was_written(spark, tmp_folder):
    big, other = "é" * 600, "z" * 1000
    rows = [(1, "http://a/ b\r\n", big, "x"), (5, None, big, "x"), (3, "u", big, "x"), (2, "u", "tiny", "x"), (4, "u", "tiny", "x"),
            (6, "u", None, "x"), (7, "u", "", "x"), (None, "u", big, "x"), (8, "u", other, "x"), (8, "u", other, "x"), (9, "u", "\r\n\r\nWARC/1.1", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    files = []
    for run in ("one", "two"):
        manifest = warc.write_archives(pages.repartition(3), f"{tmp_folder}/{run}", file_bytes=600, shard_bytes=2000)
        names = sorted(r.file for r in manifest.collect())
        files.append({n: hashlib.sha1(open(f"{tmp_folder}/{run}/{n}", "rb").read()).hexdigest() for n in names})
    assert files[0] == files[1] and len(files[0]) > 2
    held = warc.read_archives(spark, f"{tmp_folder}/one").collect()
    assert sorted((r.page_id or "", r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or "") for r in held) == sorted(
        ("" if i is None else str(i), len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
         *(("revisit", "5") if h == big and i != 5 else ("response", ""))) for i, _, h, _ in rows)
    assert {r.page_id: r.payload.decode() for r in held if r.payload} == {"5": big, "2": "tiny", "4": "tiny", "8": other, "9": "\r\n\r\nWARC/1.1"}
    warc.write_archives(pages.limit(0), f"{tmp_folder}/none")
    assert warc.read_archives(spark, f"{tmp_folder}/none").count() == 0


def labelled_docs(spark, n=1500):
    """Made-up prose; some texts hold made-up rude words, some are made of symbols or repeats."""
    rnd = random.Random(9)
    rows = []
    for i in range(n):
        words = ["".join(rnd.choice("aeioulnrst") for _ in range(rnd.randrange(2, 9))) for _ in range(rnd.randrange(30, 90))]
        toxic, good = int(rnd.random() < .2), int(rnd.random() < .8)
        for _ in range(3 * toxic):
            words[rnd.randrange(len(words))] = rnd.choice(["Grubble", "snorfy,", "BLARG"])
        if not good:
            words = [w + "%%%" for w in words] if rnd.random() < .5 else [w for w in words[:9] for _ in range(9)]
        rows.append((i, " ".join(words), good, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").cache()


@pytest.mark.parametrize("column,module,score", [("quality", quality, quality.score_quality), ("toxic", toxicity, toxicity.score_toxicity)])
def test_models_on_documents_they_have_not_seen(spark, column, module, score):
    docs = labelled_docs(spark)
    if column == "toxic":
        docs = docs.where("quality = 1")
    model = module.train(docs, docs.where("doc_id % 3 > 0").select("doc_id", column), column)
    unseen = score(docs.where("doc_id % 3 = 0"), model)
    right = unseen.agg(F.avg((F.round("score") == F.col(column)).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None, 2.0), (None, "", 2.0), (3, "a b " * 100_000, 2.0)], "doc_id long, text string, score double")
    scores = [r.score for r in score(odd, model).collect()]
    assert len(scores) == 3 and scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    assert module.train(docs, docs.limit(0).select("doc_id", column), column) is None
    assert score(odd, None).where("score = 0.5").count() == 3
    assert score(odd.limit(0), model).count() == 0


@pytest.mark.parametrize("column,module", [("quality", quality), ("toxic", toxicity)])
def test_labels_of_other_documents_take_no_places(spark, monkeypatch, column, module):
    monkeypatch.setattr(module, "LABELLED", 20)
    docs = labelled_docs(spark).where("doc_id < 40")
    others = spark.range(10_000, 30_000).select(F.col("id").alias("doc_id"), F.lit(1).alias(column))
    seen = []
    monkeypatch.setattr(module, "fit", lambda rows, labels: seen.append(len(labels)))
    module.train(docs, docs.select("doc_id", column).unionByName(others), column)
    assert seen == [20]


def test_without_labels_all_documents_stay(spark, tmp_folder):
    docs = small_docs(spark)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, tmp_folder)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_stages_leave_columns_of_any_name_alone(spark, sf0001):
    names = ["score", "epochs", "size", "shard", "row", "unnamed", "id", "_id", "_hash", "_source", "_tie", "_row", "text_hash"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf0001)
        assert result.columns[:len(docs.columns)] == docs.columns, name
        kept = result.select(*docs.columns)
        assert kept.count() > 0.3 * docs.count() and kept.exceptAll(docs.join(kept.select("doc_id"), "doc_id").select(*docs.columns)).count() == 0, name


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns = docs.columns
        result = corpus_pipeline.run(spark, folder)
        assert result.columns[:len(columns)] == columns
        assert result.select("shard").distinct().count() == 24
        assert result.select("doc_id").distinct().count() > 0.4 * docs.count()
