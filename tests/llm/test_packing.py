"""Packing: every token in one place, no padding, and the given tokenizer's ids."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import packing
from ledgerflow.llm.tables import read_table

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \n  ", "It's 2024,\tŻółć! don't", "áb   x", "word " * 30_000, "same", "same", "end.\nNext,", "Σας ΟΔΟΣ", "I\u0307 e\u0301.A\u030a,E\u0301!?b :c", "<|endoftext|>.A <|ENDOFTEXT|>", "a.b.c,.d's.'t"]


def sequences(pieces, texts, length):
    """Check the pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset) and
    return the lengths of the sequences."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    whole = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    found, filled = {i: [] for i in texts}, {}
    for p in pieces:
        ids = np.array(whole[p.doc_id][p.start : p.start + p.length], "<u4").tobytes()
        assert p.length > 0 and p.doc_tokens == len(whole[p.doc_id])
        assert (p.ids == ids) if "ids" in p else (p.ids_crc32 == zlib.crc32(ids))
        found[p.doc_id].append((p.start, p.length))
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in [*found.values(), *filled.values()]:
        parts.sort()
        assert [at for at, _ in parts] == [0, *np.cumsum([n for _, n in parts[:-1]])]
    assert all(sum(n for _, n in found[i]) == len(whole[i]) for i in texts)
    sizes = [sum(n for _, n in s) for s in filled.values()]
    assert all(size == length or size & (size - 1) == 0 for size in sizes)  # no padding anywhere
    return sizes


def test_odd_texts(spark):
    rng = np.random.default_rng(0)
    texts = dict(enumerate(ODD + ["word " * n for n in rng.integers(1, 150, 60)] + ["five words make one text"] * 50))
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in texts.items()], "doc_id long, text string, ids string, n int")
    pieces = packing.packed_pieces(docs.repartition(3), VOCABULARY, end_id=1, length=128, step=8).collect()
    sizes = sequences(pieces, texts, 128)
    assert sum(size < 128 for size in sizes) <= 7
    assert len(pieces) < len(texts) + 30_000 // 128 + 40  # few documents are cut


def test_stored_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    got = packing.document_packing(spark, small_dir)
    assert got.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    sequences(got.collect(), texts, 2048)


@pytest.mark.parametrize("texts", [[], ["a"], ["same text"] * 40])
def test_few_and_equal_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sequences(packing.packed_pieces(docs, VOCABULARY, 1, length=16, step=1).collect(), dict(enumerate(texts)), 16)


def test_patterns_are_nearly_as_few_as_the_items_fill():
    rng = np.random.default_rng(1)
    for sizes in (rng.integers(1, 65, 20_000), np.r_[np.full(5000, 33), rng.integers(1, 20, 9000)], np.full(70, 40)):
        demand = np.bincount(sizes - 1, minlength=64)
        patterns, times = packing.find_patterns(demand, 64)
        left = demand - times @ patterns
        assert (left >= 0).all() and left.sum() <= 4 * 64
        assert (patterns @ np.arange(1, 65) <= 64).all()
        most = max(sizes.sum() / 64, (sizes > 32).sum())
        assert times.sum() <= 1.01 * most + 1


def test_knapsack_matches_all_combinations():
    prices = np.array([0.1, 0.25, 0.31, 0.6])
    best = max(
        (np.dot(n, prices), n) for n in np.ndindex(12, 6, 4, 3) if np.dot(n, [1, 2, 3, 4]) <= 11
    )[0]
    assert packing.best_pattern(prices, 11) @ prices == pytest.approx(best)


def test_long_words_and_few_remembered_words(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(packing, "KNOWN_WORDS", 2)
    encoder, plain = packing.WordIds(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for _ in range(2):
        ids, ends = encoder.encode(pa.array(ODD), 1)
        want = [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in ODD]
        assert ids.tolist() == sum(want, []) and ends.tolist() == np.cumsum([len(w) for w in want]).tolist()
