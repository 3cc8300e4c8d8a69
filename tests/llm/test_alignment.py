"""Token alignment against a slow walk over both token rows.  All texts are made
up for the test."""

import random
from collections import Counter, defaultdict

import pytest

from cepflow.llm import alignment
from cepflow.llm.tokens import byte_letters, tokenizer_path

PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def slow_alignment(texts):
    """Per text (n_a, n_b, n_groups, n_links, n_best, count_sum, groups), with the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_model.encode_special_tokens = True
    letters = byte_letters()

    def piece(i):
        name = b_model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if name.startswith("<0x") else name.replace("▁", " ").encode()

    def ends(tokens):
        return [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]

    found, held = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes, b_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            found.append(([], [], [], Counter(), ""))
            continue
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        common = sorted(set(a_ends) & set(b_ends))
        sides = [[",".join(str(i) for i, e in zip(ids, at) if lo < e <= hi) for lo, hi in zip([0, *common], common)]
                 for ids, at in ((a, a_ends), (b, b_ends))]
        links = Counter((i, j) for i, x, p in zip(a, a_ends, a_bytes) for j, y, q in zip(b, b_ends, b_bytes)
                        if x - len(p) < y and y - len(q) < x)
        held.update(links.keys())
        found.append((a, b, common, links, ";".join(map("|".join, zip(*sides)))))
    highest = defaultdict(int)
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    return [(len(a), len(b), len(common), links.total(), sum(n for k, n in links.items() if held[k] == highest[k[0]]),
             sum(n * held[k] for k, n in links.items()), groups) for a, b, common, links, groups in found]


@pytest.mark.parametrize("remembered", [300_000, 50])
def test_alignment_equals_a_slow_walk(spark, monkeypatch, remembered):
    monkeypatch.setattr(alignment, "REMEMBERED", remembered)
    rnd = random.Random(4)
    letters = "aAbét ''  \n\t😀1２² _!日\x1f▁"
    words = ["the", "tokenization", "Olá,", "naïve", "日本語", "x=1;", "<|endoftext|>", "<s>", "3.14", "", "\n"]
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(30))) for _ in range(150)]
    texts += [" ".join(rnd.choice(words) for _ in range(rnd.randrange(40))) for _ in range(100)]
    texts += [None, "", " ", "   ", " a", "a ", "a  b", "▁", "a" * 3000, texts[3], texts[3]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, texts[160], 0)],
                                 "doc_id long, text string, n_a int").repartition(3)
    found = alignment.link_strength(alignment.align_tokens(docs, *PATHS))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    got = [tuple(r) for r in found.select(names).collect()]
    expected = [(i, *r) for i, r in zip([*range(len(texts)), None], slow_alignment([*texts, texts[160]]))]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert alignment.link_strength(alignment.align_tokens(docs.limit(0), *PATHS)).count() == 0
