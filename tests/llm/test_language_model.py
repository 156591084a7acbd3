"""The n-gram model against a plain Kneser-Ney computation with dictionaries."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import language_model as lm
from tests.llm.test_text_operators import ODD, SCHEMA, sentence, words_of


def plain_scores(training, texts, spelled):
    """Probabilities by the formulas, on tuples of words; None is a text's end."""
    def triples(text):
        tokens = ["<s>", "<s>", *words_of(text), None]
        return [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]

    counts = [Counter(t for text in training for t in triples(text))]
    for _ in range(2):
        counts.append(Counter(gram[1:] for gram in counts[-1]))
    levels = []
    for table in counts:
        n = [sum(c == k for c in table.values()) for k in (1, 2, 3, 4)]
        after = defaultdict(list)
        for gram, c in table.items():
            after[gram[:-1]].append(c)
        levels.append((table, after, lm.discounts(n)))

    def chance(gram, level):
        if level == 3:
            return spelled[gram[0]] if gram else 1
        table, after, cut = levels[level]
        seen = after.get(gram[:-1], [])
        lower = chance(gram[1:] if level < 2 else gram, level + 1)
        if not seen:
            return lower
        c = table[gram]
        rest = sum(cut[min(k, 3) - 1] for k in seen)
        return (c - (cut[min(c, 3) - 1] if c else 0) + rest * lower) / sum(seen)

    return [sum(math.log10(chance(t, 0)) for t in triples(text)) for text in texts]


def test_model_equals_the_formulas(spark):
    rows = [(i, sentence(i % 30, 40)) for i in range(60)] + ODD
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    training = docs.where("doc_id % 5 <> 0")
    got = {r.doc_id: r.score for r in lm.score_texts(docs, training).collect()}
    table = lm.letter_table(training)[0]
    words = sorted({w for _, t in rows for w in words_of(t)})
    spelled = dict(zip([*words, None], lm.spelling(pa.array(words), table)))
    want = plain_scores([t for i, t in rows if i % 5], [t for _, t in rows], spelled)
    assert [got[i] for i, _ in rows] == pytest.approx(want)


def test_letters_after_each_beginning_add_up_to_one(spark):
    table, size, _ = lm.letter_table(spark.createDataFrame([("Some words\tżółw",), (None,)], "text string"))
    assert np.allclose((10.0**table).sum(1), 1, atol=1e-4)
    assert size == len("Some words\tżółw\n\n".encode())


def test_rare_runs_count_in_any_corpus(spark):
    # a run of words that one text among many holds is still known to the model
    rare = "unlikely neighbours meet here"
    docs = spark.createDataFrame([(0, rare), *[(i, sentence(i, 50)) for i in range(1, 400)]], SCHEMA)
    texts = spark.createDataFrame([(0, rare), (1, "here meet neighbours unlikely")], SCHEMA)
    got = {r.doc_id: r for r in lm.score_texts(texts, docs).collect()}
    assert got[0].score > got[1].score + 4
    assert got[0].base_score == pytest.approx(got[1].base_score)


def test_no_training_and_no_texts(spark):
    empty, docs = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b"), (2, None)], SCHEMA)
    assert lm.score_texts(empty, docs).collect() == []
    got = {r.doc_id: r for r in lm.score_texts(docs, empty).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[2].n_tokens) == (3, 0, 0, 1)
    assert -math.inf < got[1].score < got[2].score < 0
