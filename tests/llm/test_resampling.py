"""Importance resampling against a plain restatement on texts made up for the test."""

import hashlib
import math
import re
import zlib
from collections import Counter

from ledgerflow.llm import resampling

TEXTS = [
    None, "", " .,- ", "One", "the Quick brown fox " * 6, "żółta ŁÓDŹ naïve 12x " * 7, "a\x00b\x7fc d_e f/g " * 8,
    "river stone mill " * 4000, "same text " * 15, "same text " * 15, "river mill " * 10,
]
TARGET = [None, "river stone mill river", "quick mill"]


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def brute(rows, target, percent):
    corpus, aim = Counter(), Counter()
    for _, text in rows:
        corpus += features(text)[1]
    for text in target:
        aim += features(text)[1]
    s_all, t_all = corpus.total(), aim.total()
    out = {}
    for doc_id, text in rows:
        n_words, found = features(text)
        gain = {b: math.floor(1000 * math.log((aim[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000)))) for b in found}
        weight = sum(gain[b] * n for b, n in found.items())
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [n_words, found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    able = sorted((-row[3], doc_id) for doc_id, row in out.items() if row[0] >= 20)
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[: percent * len(able) // 100])}
    return {(doc_id, *row[1:], ranks.get(doc_id)) for doc_id, row in out.items()}


def test_resample_matches_restatement(spark):
    rows = [(10 * i, t) for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame([(i, t, i, 0.5) for i, t in rows], "doc_id long, text string, rank int, n_words double")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resampling.resample(docs, target, percent=40).collect()
    assert {tuple(r) for r in got} == brute(rows, TARGET, 40) and len(got) == len(rows)


def test_parts_of_a_text_count_like_the_whole(monkeypatch):
    text = ("tiny words and " + "x" * 90 + " more ") * 20
    whole = resampling.count_features(text.encode())
    for part in (1, 2, 7, 60):
        monkeypatch.setattr(resampling, "PART", part)
        assert resampling.count_features(text.encode()) == whole


def test_stored_tables(spark, tmp_path):
    # made-up tables, once with rows and once without
    docs = [(i, t) for i, t in enumerate(TEXTS * 2)]
    for name, rows in (("full", docs), ("empty", [])):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(t,) for t in TARGET[: len(rows)]], "text string").write.parquet(f"{folder}/benchmark.parquet")
        got = resampling.document_resample(spark, folder)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert {tuple(r) for r in got.collect()} == (brute(rows, TARGET, 5) if rows else set())
