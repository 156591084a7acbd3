"""Toxicity scores from a weighted lexicon.

Texts are folded (case, accents, look-alike letters, digits used as letters),
then one Aho-Corasick automaton finds all lexicon terms at word starts.  The
weights found are summed and divided by a power of the text's length; phrases
in which a term is harmless take its weight back.  The lexicon, the exception
phrases, the power and the final logistic curve are learned from labelled texts.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.packing import text_slices
from ledgerflow.llm.tables import id_remainder, read_table, stored

SLICE = 1 << 21  # bytes of text scored at once

# Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁαεικνορτυχ", "abekmhopctyxijsdaeikvoptux"))
DIGIT_LETTERS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


def _fold_table() -> dict[int, str]:
    table = {}
    for code in range(0x250):
        char = chr(code)
        base = unicodedata.normalize("NFKD", char)[0]
        table[code] = base if base.isalnum() else " "
    table.update({ord(k): v for k, v in (LOOKALIKES | DIGIT_LETTERS).items()})
    return table


FOLD = _fold_table()


def fold(text: str | None) -> str:
    """The text in lower case with look-alikes replaced, words set off by single
    characters of space, and a space at both ends.  Null gives one space."""
    return f" {(text or '').lower().translate(FOLD)} "


@dataclass
class Lexicon:
    """Folded terms, each matched where a word starts, with their weights; phrases
    that take a term's weight back; and the curve from density to score."""

    weights: dict[str, float]
    exceptions: dict[str, float] = field(default_factory=dict)
    power: float = 0.5
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (weight, term))
        for phrase, weight in self.exceptions.items():
            found.add_word(f" {phrase} ", (-weight, phrase))
        if len(found):
            found.make_automaton()
        return found

    def densities(self, texts: Iterable[str | None]) -> np.ndarray:
        """Logarithm of matched weight over length to the power, for each text."""
        automaton = self.automaton()
        out = []
        for text in texts:
            folded = fold(text)
            total = sum(value[0] for _, value in automaton.iter(folded)) if len(automaton) else 0.0
            out.append(math.log(1e-3 + max(0.0, total) / (len(folded) / 6 + 10) ** self.power))
        return np.array(out)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.densities(texts) + self.offset, -50, 50)))


def _terms(text: str | None) -> set[str]:
    """Words of a folded text and their beginnings of four letters or more."""
    words = set(fold(text).split())
    return {word[:n] for word in words for n in range(4, min(len(word), 10) + 1)} | {w for w in words if len(w) == 3}


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Slope and offset of a ridge-regularised logistic curve, and its loss."""
    data, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ w, -50, 50)))
        hessian = (data * (p * (1 - p))[:, None]).T @ data + 1e-2 * np.eye(2)
        w -= np.linalg.solve(hessian, data.T @ (p - y) + 1e-2 * w)
    p = np.clip(1 / (1 + np.exp(-np.clip(data @ w, -50, 50))), 1e-9, 1 - 1e-9)
    return w[0], w[1], float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def _cover(texts: list[list[str]], weights: dict[str, float]) -> list[str]:
    """Few terms that together explain the texts: again and again the term with the
    largest gain, of equals the heaviest, then the longest.  A text counts half as
    much for each chosen term that it holds, so words that recur only because a text
    was copied gain little; a term needs a gain of 2, however many texts there are."""
    holders: dict[str, list[int]] = {}
    for i, terms in enumerate(texts):
        for term in terms:
            holders.setdefault(term, []).append(i)
    left = np.ones(len(texts))
    chosen: list[str] = []
    while holders:
        gains = {term: left[held].sum() for term, held in holders.items()}
        holders = {term: held for term, held in holders.items() if gains[term] >= 2}
        if not holders:
            break
        best = max(holders, key=lambda t: (gains[t], weights[t], len(t), t))
        chosen.append(best)
        left[holders[best]] /= 2
        holders = {t: held for t, held in holders.items() if not (t.startswith(best) or best.startswith(t))}
    return chosen


def learn_lexicon(
    labelled: DataFrame, toxic_texts: int = 2000, clean_texts: int = 4000, min_z: float = 2.8
) -> Lexicon:
    """Learn from rows (text, toxic): at most ``toxic_texts`` different texts labelled 1
    and ``clean_texts`` labelled 0, taken in the order of a hash of the text.

    Candidate terms have a log-odds ratio between the classes at least ``min_z``
    standard errors, and 1.5, above zero; those that explain the toxic texts are kept.  Rows with a null text or label are
    left out; without texts of both classes no text scores above one half.
    """
    rows = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int"))
    rows = rows.withColumn("order", F.xxhash64("text")).dropDuplicates(["order", "toxic"])
    sample = (
        rows.where("toxic = 1").orderBy("order").limit(toxic_texts)
        .unionByName(rows.where("toxic = 0").orderBy("order").limit(clean_texts))
        .select("text", "toxic").repartition(labelled.sparkSession.sparkContext.defaultParallelism).cache()
    )
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    positives, negatives = sizes.get(1, 0), sizes.get(0, 0)
    if not positives or not negatives:
        return Lexicon({}, offset=-10.0)

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.text, batch.toxic):
                counts[toxic].update(_terms(text))
            terms = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]})

    odds = F.log((F.col("toxic") + 0.5) / (positives + 1)) - F.log((F.col("clean") + 0.5) / (negatives + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    found = {
        r.term: r.weight
        for r in sample.mapInPandas(count_terms, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 3").withColumn("weight", odds).where(F.col("weight") > F.greatest(F.lit(1.5), min_z * error))
        .select("term", "weight").collect()
    }

    def list_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"terms": [sorted(found.keys() & _terms(text)) for text in batch.text]})

    texts = [r.terms for r in sample.where("toxic = 1").mapInPandas(list_terms, "terms array<string>").collect()]
    weights = {term: found[term] for term in _cover(texts, found)}
    lexicon = Lexicon(weights)

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            out = []
            for text, toxic in zip(batch.text, batch.toxic):
                folded, seen = " ".join(["", *fold(text).split(), ""]), set()
                for end, (weight, term) in automaton.iter(folded) if len(automaton) else ():
                    start = end - len(term) + 1
                    before = folded[folded.rfind(" ", 0, start - 1) + 1 : start]
                    stop = folded.find(" ", end)
                    after = folded[stop : folded.find(" ", stop + 1)] if stop + 1 < len(folded) else ""
                    seen |= {(p, weight) for p in (before + folded[start:stop], folded[start:stop] + after) if " " in p.strip()}
                out += [(phrase, weight, toxic) for phrase, weight in seen]
            yield pd.DataFrame(out, columns=["phrase", "weight", "toxic"])

    lexicon.exceptions = {
        r.phrase: r.weight
        for r in sample.mapInPandas(phrases, "phrase string, weight double, toxic int")
        .groupBy("phrase").agg(F.max("weight").alias("weight"), F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
        .where("toxic = 0 and texts >= 3").collect()
    }

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {"toxic": batch.toxic}
            for power in (25, 50, 75, 100):
                lexicon.power = power / 100
                out[f"p{power}"] = lexicon.densities(batch.text)
            yield pd.DataFrame(out)

    points = sample.mapInPandas(matched, "toxic int, p25 double, p50 double, p75 double, p100 double").toPandas()
    fits = {p: _fit_logistic(points[f"p{p}"].to_numpy(), points.toxic.to_numpy()) for p in (25, 50, 75, 100)}
    best = min(fits, key=lambda p: fits[p][2])
    lexicon.power, (lexicon.slope, lexicon.offset, _) = best / 100, fits[best]
    sample.unpersist()
    return lexicon


def score_texts(docs: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; a column of that name is replaced.
    Null and empty texts score like texts without any match."""

    @F.arrow_udf("double")
    def add(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            for part in text_slices(pa.record_batch([texts], [text]), SLICE, 0):
                yield pa.array(lexicon.scores(part.column(0).to_pylist()))

    # Only the text goes to the Python workers, and they unpack a slice of it at a time.
    return docs.drop(score).withColumn(score, add(F.col(f"`{text}`")))


def training_rows(docs: DataFrame, labels: DataFrame, toxic_texts: int = 2000, clean_texts: int = 4000) -> DataFrame:
    """Labelled texts of the training folds, those whose id's remainder by 5 is not 0:
    at most ``toxic_texts`` different ones labelled 1 and ``clean_texts`` labelled 0,
    in the order of a hash of the text.

    All texts are hashed where they lie, so only the chosen ones leave their tasks.
    """
    train = labels.select("doc_id", "toxic").where((id_remainder("doc_id", 5) != 0) & F.col("toxic").isin(0, 1))
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("order"))
    labelled = stored(
        texts.select("doc_id", "order").join(train, "doc_id").groupBy("toxic", "order").agg(F.min("doc_id").alias("doc_id")), "labelled"
    )
    chosen = labelled.where("toxic = 1").orderBy("order").limit(toxic_texts).unionByName(
        labelled.where("toxic = 0").orderBy("order").limit(clean_texts)
    )
    return stored(texts.join(F.broadcast(chosen), ["doc_id", "order"]).select("text", "toxic"), "training-texts")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; ``held_out`` marks those whose labels were not learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(training_rows(docs, read_table(spark, folder, "labels")))
    return score_texts(docs, lexicon).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
