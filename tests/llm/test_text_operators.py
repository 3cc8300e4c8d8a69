"""Token counts, fingerprints, phrases and passages against brute force.  All
texts are made up for the tests."""

import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from cepflow.llm import passages, phrases, simhash, tokens
from cepflow.llm.components import connected_components

DOCS = "doc_id long, text string, size string, score string"
SPACE = "\t\n\x0b\x0c\r "


def made_up_docs(seed=1, n=120):
    """Texts of few words, so that much repeats; copies, blanks, nulls, one very
    long text, a repeated row, and extra columns with names the operators use."""
    rnd = random.Random(seed)
    words = ["Ab", "ab", "é", "x1", "no-de", "K", "日本", "q.", "zz", "W", "v", "u", "t!", "s"]
    texts = ["".join(rnd.choice(words) + rnd.choice(SPACE) for _ in range(rnd.randrange(60))) for _ in range(n)]
    texts += [texts[3], texts[4] + "ab ab", None, "", " \n ", "ab " * 30_000, "one"]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    return rows + [rows[0], (None, texts[5], None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS).repartition(5)


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    rnd = random.Random(2)
    letters = "aAbét ''  \n\t😀1２² ​-_!日\x1f\x00"
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(50))) for _ in range(800)]
    texts += ["", "a" * 5000, " " * 300, "x<|endoftext|>  <|endoftext|>y", "we're 'S don't  it's"]
    rows = [(i, t, "", "") for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, (None, None, "", "")], DOCS)
    got = {r.doc_id: r for r in tokens.count_tokens(df, path).collect()}
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [got[i].n_tokens for i in range(len(texts))] == [len(e.ids) for e in expected]
    assert all(got[i].n_bytes == len(t.encode()) for i, t in enumerate(texts))
    assert (got[None].n_bytes, got[None].n_tokens, got[None].over_limit) == (0, 0, False)
    assert tokens.count_tokens(df.limit(0), path).count() == 0


def slow_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_groups(docs):
    rows = [r for r in docs.collect() if len(r.text or "") < 10_000]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert all(got[r.doc_id].fingerprint % (1 << 64) == slow_fingerprint(r.text) for r in rows)
    blank = {r.doc_id for r in rows if not (r.text or "").split() and r.doc_id is not None}
    assert {got[i].component_id for i in blank} == {min(blank)}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(
        {r.component_id for r in got.values()})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [256, 2])
@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_close_pair_of_fingerprints_is_linked(spark, monkeypatch, crowded, distance):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rnd = random.Random(distance)
    values = {0, -1, 1 << 62}
    for _ in range(25):
        centre = rnd.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(5))) for _ in range(12)}
    values = {v - (1 << 64) if v >= 1 << 63 else v for v in values}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {frozenset((r.a, r.b)) for r in simhash.linked_fingerprints(table, distance).collect()}
    assert got == {frozenset((a, b)) for a in values for b in values
                   if a != b and ((a ^ b) % (1 << 64)).bit_count() <= distance}


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(1000, i) for i in range(1, 60)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (500, 501), (501, 500), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == ({i: 100 for i in range(100, 141)} | {i: 1 for i in [*range(1, 60), 1000]} | {500: 500, 501: 500})
    assert connected_components(links.limit(0)).count() == 0


def plain_words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if c.isascii() and c.isalnum() or not c.isascii() else " " for c in low).split(" ")


@pytest.mark.parametrize("broadcast_rows", [phrases.BROADCAST_ROWS, 50])
def test_benchmark_phrases(spark, docs, monkeypatch, broadcast_rows):
    monkeypatch.setattr(phrases, "BROADCAST_ROWS", broadcast_rows)
    rows = docs.collect()
    longer = [r.text for r in rows if r.text and 60 < len(r.text) < 400][:6]
    items = [*((i, t[10:80]) for i, t in enumerate(longer)), (70, "one"), (71, None), (72, "..."), (None, longer[0][5:90])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for i, text in items:
        words = [w for w in plain_words(text) if w]
        for s in range(max(1, len(words) - 5) if words else 0):
            windows.setdefault(tuple(words[s:s + 6]), set()).add(i)
    expected = []
    for r in rows:
        words = [w for w in plain_words(r.text) if w]
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for s in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[s:s + size])):
                    hit |= set(range(s, s + size))
                    found |= ids - {None}
        expected.append((r.doc_id, len(words), len(hit), sorted(map(str, found))))
    got = [tuple(r) for r in phrases.benchmark_hits(docs, benchmark, 6).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and any(e[2] for e in expected)
    left = phrases.drop_contaminated(docs, benchmark, 6)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {e[0] for e in expected} - {e[0] for e in expected if e[2]}
    assert phrases.benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert phrases.benchmark_hits(docs.limit(0), benchmark).count() == 0


def test_rows_without_an_id_are_told_apart(spark):
    texts = ["a b c d e f", "one two three four", "one two three four", "p q r s t u", "p q r s t u"]
    docs = spark.createDataFrame(list(zip([None, None, None, 7, None], texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "b c d")], "item_id long, text string")
    clean = phrases.drop_contaminated(docs, benchmark, 3)
    assert sorted(r.text for r in clean.collect()) == sorted(texts[1:])
    assert sorted(map(tuple, simhash.keep_one(docs).collect()), key=str) == sorted(
        [(None, texts[0]), (None, texts[1]), (7, texts[3])], key=str)


def test_proximity_takes_words_in_any_order(spark):
    docs = spark.createDataFrame([(1, "far red blue green far"), (2, "green x x x x red blue"), (3, "blue green RED")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, "red green blue"), (8, None)], "item_id long, text string")
    near = phrases.near_benchmark(docs, benchmark, 3, reach=2)
    assert {(r.doc_id, *r["items"]) for r in near.collect()} == {(1, "9"), (3, "9")}
    assert {r.doc_id for r in phrases.near_benchmark(docs, benchmark, 3, reach=6).collect()} == {1, 2, 3}
    assert phrases.benchmark_hits(docs, benchmark, 3).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_repeated_passages(spark, docs, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    first, texts = {}, {}
    for r in docs.collect():
        texts[r.doc_id] = words = (r.text or "").encode().split()
        for s in range(len(words) - 4) if r.doc_id is not None else ():
            key = tuple(words[s:s + 5])
            first[key] = min(first.get(key, r.doc_id), r.doc_id)
    got = passages.remove_repeats(docs, 5).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for r in got:
        words = texts[r.doc_id]
        keep = [True] * len(words)
        for s in range(len(words) - 4) if r.doc_id is not None else ():
            if first[tuple(words[s:s + 5])] < r.doc_id:
                keep[s:s + 5] = [False] * 5
        left = b" ".join(w for w, k in zip(words, keep) if k)
        assert (r.n_words, r.n_removed, hashlib.sha256(r.kept_text.encode()).digest()) == (
            len(words), keep.count(False), hashlib.sha256(left).digest())
        for span in r.factors:
            source = texts[span.source]
            copied = words[span.start:span.start + 5]
            assert span.source < r.doc_id and any(source[s:s + 5] == copied for s in range(len(source)))
    assert len(got) == docs.count() and any(r.n_removed for r in got)
    assert passages.remove_repeats(docs.limit(0)).count() == 0


