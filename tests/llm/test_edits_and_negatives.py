"""Edit fingerprints and hard negatives against brute force.  All rows are made up
for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cepflow.llm import edits, negatives


def prose(rnd, words):
    return " ".join("".join(rnd.choice("aeioulnrstéã") for _ in range(rnd.randrange(1, 9))) for _ in range(words))


def test_likeness_falls_with_the_number_of_edits(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(150):
        text = prose(rnd, 400)
        for kind, many in (("same", 0), ("few", 2), ("many", 40)):
            changed = text
            for _ in range(many):
                at = rnd.randrange(len(changed))
                changed = changed[:at] + rnd.choice(["", "x", "yz"]) + changed[at + rnd.randrange(3):]
            rows.append((i, kind, text, changed))
        rows.append((i, "other", text, prose(rnd, 400)))
    table = spark.createDataFrame(rows, "id int, kind string, text string, changed string")
    prints = edits.with_fingerprints(table, {"text": "a", "changed": "b"}).withColumn("near", edits.likeness("a", "b"))
    near = {r.kind: r.near for r in prints.groupBy("kind").agg(F.avg("near").alias("near")).collect()}
    assert near["same"] == 1 and near["few"] > 0.75 > near["many"] + 0.2 and near["many"] > 0.1 > near["other"]


def test_fingerprints_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(edits, "_STRETCH", 1000)
    texts = [None, "", "a", "a", "é" * 5000, "ab" * 40_000, "日本語 " * 700]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = edits.with_fingerprints(docs, {"text": "fingerprint"}).orderBy("doc_id").collect()
    prints = [bytes(r.fingerprint) for r in got]
    assert prints[0] == prints[1] == bytes(64) and prints[2] == prints[3] and len(set(prints)) == 5
    monkeypatch.setattr(edits, "_STRETCH", 1 << 20)
    again = edits.with_fingerprints(docs, {"text": "fingerprint"}).orderBy("doc_id").collect()
    assert again == got and got[0].node == "clash"
    assert edits.with_fingerprints(docs.limit(0), {"text": "fingerprint"}).count() == 0


def test_groups_of_near_copies(spark):
    rnd = random.Random(2)
    rows, group = [], {}
    for g in range(60):
        text = prose(rnd, 300)
        for _ in range(rnd.choice([1, 2, 5, 30])):
            at = rnd.randrange(len(text))
            group[len(rows)] = g
            rows.append((len(rows), text[:at] + "x" + text[at:]))
    rows += [(None, rows[0][1]), (len(rows), rows[1][1])]
    group[len(rows) - 2] = group[1]
    prints = edits.with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), {"text": "fingerprint"}).cache()
    got = {r.doc_id: r.component_id for r in prints.join(edits.near_copies(prints), "fingerprint").collect()}
    first = {}
    for i, g in sorted(group.items()):
        first.setdefault(g, i)
    assert all(group[got[i]] == group[i] for i in group)
    assert sum(got[i] == first[group[i]] for i in group) > 0.9 * len(group)
    assert edits.near_copies(prints.limit(0)).count() == 0


def test_every_link_between_fingerprints_counts(spark):
    """Made-up fingerprints: chains whose neighbours differ in as many digits as a
    link allows, but for one step that goes further."""
    rnd = np.random.default_rng(4)
    rows = []
    for _ in range(40):
        digits = rnd.integers(0, 16, edits.DIGITS)
        for step in range(6):
            rows.append((len(rows), digits.copy()))
            changed = rnd.choice(edits.DIGITS, 25 if step == 2 else 24, replace=False)
            digits[changed] = (digits[changed] + rnd.integers(1, 16, len(changed))) % 16
        for _ in range(6):  # copies in one digit, all in one group
            rows.append((len(rows), np.where(np.arange(edits.DIGITS) == rnd.integers(edits.DIGITS), (digits + 1) % 16, digits)))
    table = spark.createDataFrame([(i, bytearray((d[::2] << 4 | d[1::2]).astype(np.uint8).tobytes())) for i, d in rows],
                                  "doc_id long, fingerprint binary")
    got = {r.doc_id: r.component_id for r in table.join(edits.near_copies(table), "fingerprint").collect()}
    prints = np.array([d for _, d in rows])
    linked = (prints[:, None] == prints[None]).sum(axis=2) >= edits.DIGITS - 24
    group = np.arange(len(rows))
    for _ in range(30):
        group = np.array([group[near].min() for near in linked])
    assert [got[i] for i in range(len(rows))] == group.tolist()


def test_crowded_bands_make_few_pairs_and_lose_no_link(spark, monkeypatch):
    """Made-up fingerprints: variants of one that share many bands, most of them too
    different to be linked."""
    rnd = np.random.default_rng(5)
    base, rows = rnd.integers(0, 16, edits.DIGITS), []

    def variant(digits, many):
        changed = rnd.choice(edits.DIGITS, many, replace=False)
        digits = digits.copy()
        digits[changed] = (digits[changed] + rnd.integers(1, 16, many)) % 16
        return digits

    for number in range(300):
        rows.append(variant(base, 30))
        if number % 3 == 0:
            rows.append(variant(rows[-1], 24))
    sizes, stored = {}, edits.stored

    def counted(df, name):
        found = stored(df, name)
        sizes[name] = max(sizes.get(name, 0), found.count())
        return found

    monkeypatch.setattr(edits, "stored", counted)
    monkeypatch.setattr(edits, "BLOCK", 50, raising=False)
    table = spark.createDataFrame([(i, bytearray((d[::2] << 4 | d[1::2]).astype(np.uint8).tobytes())) for i, d in enumerate(rows)],
                                  "doc_id long, fingerprint binary")
    got = {r.doc_id: r.component_id for r in table.join(edits.near_copies(table), "fingerprint").collect()}
    prints = np.array(rows)
    linked = (prints[:, None] == prints[None]).sum(axis=2) >= edits.DIGITS - 24
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        group = np.array([group[near].min() for near in linked])
    assert [got[i] for i in range(len(rows))] == group.tolist()
    assert 100 < len(set(group.tolist())) < len(rows) and sizes["candidates"] < 10 * len(rows)


def slow_negatives(rows, chosen):
    """(anchor, positive, rank, negative, positive_score, negative_score) in plain Python."""
    good = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for i in filter(chosen, good):
        label, anchor = good[i]
        near = sorted((-sum(map(int.__mul__, anchor, v)), j) for j, (_, v) in good.items() if len(v) == len(anchor))
        for p, positive in [(s, j) for s, j in near if good[j][0] == label and j != i][:5]:
            inside = [(s, j) for s, j in near if good[j][0] != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            found += [(i, positive, rank, j, -p, -s) for rank, (s, j) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("tile,anchors,step", [(8192, 1024, 8), (40, 8, 3)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tile, anchors, step):
    for name, value in (("TILE", tile), ("ANCHORS", anchors), ("STEP", step)):
        monkeypatch.setattr(negatives, name, value)
    rnd = np.random.default_rng(6)
    # Few distinct values, so that scores tie; one vector is a third of all rows.
    rows = [(i, (rnd.integers(-2, 4, 12) / 8).tolist() if i % 3 else [0.25] * 12, int(rnd.integers(4))) for i in range(400)]
    rows += [(401, None, 1), (402, [0.5] * 12, None), (403, [math.nan] * 12, 1), (404, [math.inf] + [1.0] * 11, 1),
             (405, [None] + [1.0] * 11, 1), (406, [], 2), (410, [0.5, 0.1], 1), (411, [0.5, 0.2], 1), (412, [0.3, 0.1], 0), (None, [1.0] * 12, 1)]
    table = spark.createDataFrame([*rows, rows[1], rows[20]], "vec_id long, embedding array<float>, label int")
    table = table.withColumn("score", F.lit("clash")).repartition(3)
    got = negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    floats = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    expected = slow_negatives(floats, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 500
    assert negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
