"""Benchmark decontamination by latent semantic retrieval.

Passages that hold enough words of a benchmark text to be a leak are candidates.  A
candidate is a leak if it holds most of the text's words in their order, or fewer
words together with the text's answer.  Words in order may be chance where they are
scattered: then the passage must also be near the text in a small common space, which
a distributed randomised singular value decomposition of TF-IDF vectors gives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.packing import text_slices
from ledgerflow.llm.tables import read_table, stored
from ledgerflow.llm.words import split_words

SLICE = 1 << 20  # bytes of text compared with the benchmark at once
PASSAGE = 96  # words in a passage of the corpus
STRIDE = 32  # words between the begins of two passages
PART = PASSAGE - STRIDE  # longest part of a benchmark text, so that some passage holds it whole
MATCHES = "doc_id long, item_id long, cosine double, overlap double, answered boolean"


class Benchmark:
    """Benchmark texts as parts of at most ``PART`` words, and their vocabulary."""

    def __init__(self, items: list[tuple[int, str | None, str | None]]):
        words = split_words(pa.array([text for _, text, _ in items], pa.string()))
        hashed = words.hashes()[words.codes]
        self.items, self.parts, self.answers = [], [], []
        for (item, text, answer), start, end in zip(items, words.starts[:-1], words.starts[1:]):
            last = (text or "").rstrip(" .!?\n").replace("\n", ". ").rpartition(". ")[2]
            given = split_words(pa.array([answer or last]))
            count = -(-(end - start) // PART)
            for piece in np.array_split(hashed[start:end], count) if count else []:
                self.items.append(item)
                self.parts.append(piece)
                self.answers.append(given.hashes()[given.codes])
        self.vocabulary = np.unique(np.concatenate([*self.parts, np.zeros(0, np.uint64)]))

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """Places in the vocabulary, -1 for words outside it."""
        places = np.searchsorted(self.vocabulary, hashes).clip(max=len(self.vocabulary) - 1)
        return np.where(self.vocabulary[places] == hashes, places, -1)


class Signals:
    """The words of each benchmark part that are in the fewest texts, so many that no
    passage with ``share`` of all the part's words can lack more than some of them."""

    def __init__(self, benchmark: Benchmark, frequencies: np.ndarray, share: float):
        terms, times, least = [], [], []
        for part in benchmark.parts:
            own, counts = np.unique(benchmark.terms(part), return_counts=True)
            order = np.argsort(frequencies[own], kind="stable")
            needed = max(1, math.ceil(share * len(part) - 1e-9))
            lacking = len(part) - needed
            sums = np.cumsum(counts[order])
            last = np.searchsorted(sums, lacking + -(-needed // 2))
            terms.append(own[order][: last + 1])
            times.append(counts[order][: last + 1])
            least.append(sums[last] - lacking)
        self.parts = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        self.least, terms = np.array(least), np.concatenate(terms)
        order = np.argsort(terms, kind="stable")
        self.parts, self.times = self.parts[order], np.concatenate(times)[order]
        self.sizes = np.append(np.bincount(terms, minlength=len(frequencies)), 0)  # the last for words outside the vocabulary
        self.begins = np.cumsum(self.sizes) - self.sizes

    def candidates(self, terms: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and the parts they may hold, by passage.  The word at a place has a
        term and lies in the passages ``first`` to ``last``."""
        places = np.flatnonzero(self.sizes[terms])
        spread = (last - first + 1)[places]
        passage = np.repeat(first[places], spread) + _within(spread)
        held = np.unique(passage * len(self.sizes) + np.repeat(terms[places], spread))
        passage, term = held // len(self.sizes), held % len(self.sizes)
        size = self.sizes[term]
        entry = np.repeat(self.begins[term], size) + _within(size)
        pairs, which = np.unique(np.repeat(passage, size) * len(self.least) + self.parts[entry], return_inverse=True)
        passage, part = pairs // len(self.least), pairs % len(self.least)
        enough = np.bincount(which, self.times[entry], minlength=len(pairs)) >= self.least[part]
        return passage[enough], part[enough]


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each run of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def document_frequencies(docs: DataFrame, benchmark: Benchmark) -> tuple[np.ndarray, int]:
    """For each word of the vocabulary the number of texts that hold it, and that of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(benchmark.vocabulary)
        held, texts = np.zeros(size + 1, np.int64), 0
        for batch in (part for whole in batches for part in text_slices(whole, SLICE, 0)):
            words = split_words(batch.column(0))
            terms = benchmark.terms(words.hashes())[words.codes] if len(words.codes) else np.zeros(0, np.int64)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(words.starts))
            pairs = np.unique(owner[terms >= 0] * size + terms[terms >= 0])
            held[:size] += np.bincount(pairs % size, minlength=size)
            texts += batch.num_rows
        held[size] = texts
        yield pa.RecordBatch.from_pydict({"term": np.arange(size + 1), "n": held})

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(len(benchmark.vocabulary) + 1, np.int64)
    found[rows.term] = rows.n
    return found[:-1], int(found[-1])


def _vectors(benchmark: Benchmark, passages: list[np.ndarray], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF vectors of length 1 as (row, term, weight)."""
    size = len(benchmark.vocabulary)
    terms = benchmark.terms(np.concatenate([*passages, np.zeros(0, np.uint64)]))
    rows = np.repeat(np.arange(len(passages)), [len(p) for p in passages])
    pairs, counts = np.unique(rows[terms >= 0] * size + terms[terms >= 0], return_counts=True)
    rows, terms = pairs // size, pairs % size
    weights = (1 + np.log(counts)) * idf[terms]
    norms = np.sqrt(np.bincount(rows, weights**2, minlength=len(passages)))
    return rows, terms, weights / np.maximum(norms[rows], 1e-12)


def _times(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, basis: np.ndarray, count: int) -> np.ndarray:
    """The product of the vectors with a dense matrix that has a row for each term."""
    out = np.zeros((count, basis.shape[1]))
    np.add.at(out, rows, weights[:, None] * basis[terms])
    return out


def latent_basis(passages: DataFrame, benchmark: Benchmark, idf: np.ndarray, rank: int = 128, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix, a row for each term.

    Starts from random directions and multiplies them by the matrix and its
    transpose; each task does so for its own passages and the sums meet per term.
    """
    size = len(benchmark.vocabulary)
    own = _vectors(benchmark, benchmark.parts, idf)
    basis = np.random.default_rng(5).normal(size=(size, min(rank, size)))
    for _ in range(rounds):

        def multiply(batches: Iterator[pd.DataFrame], basis: np.ndarray = basis) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(basis)
            # A dense row for every word of the slice is held at once.
            for batch in (whole[i : i + 500] for whole in batches for i in range(0, len(whole), 500)):
                rows, terms, weights = _vectors(benchmark, [np.array(w, np.int64).view(np.uint64) for w in batch.words], idf)
                np.add.at(total, terms, weights[:, None] * _times(rows, terms, weights, basis, len(batch))[rows])
            used = np.flatnonzero(np.abs(total).sum(axis=1))
            if len(used):
                yield pd.DataFrame({"term": used, "row": list(total[used])})

        sums = passages.select("words").mapInPandas(multiply, "term long, row array<double>").groupBy("term").agg(
            vector_to_array(Summarizer.sum(array_to_vector("row"))).alias("row")
        ).toPandas()
        rows, terms, weights = own
        product = np.zeros_like(basis)
        np.add.at(product, terms, weights[:, None] * _times(rows, terms, weights, basis, len(benchmark.parts))[rows])
        if len(sums):
            product[sums.term] += np.stack(sums.row)
        basis, _ = np.linalg.qr(product)
    return basis


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest sequence of words that both hold in order."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = open_ = (1 << len(a)) - 1
    for word in b.tolist():
        hit = open_ & places.get(word, 0)
        open_ = ((open_ + hit) | (open_ - hit)) & full
    return len(a) - open_.bit_count()


def compact_subsequence(part: np.ndarray, words: np.ndarray) -> int:
    """The longest common subsequence within a stretch of twice the part's length.
    Such stretches begin at every half length, so each of 1.5 lengths lies in one."""
    size, step = 2 * len(part), max(1, len(part) // 2)
    starts = range(0, max(1, len(words) - size + step), step)
    return max(common_subsequence(part, words[s : s + size]) for s in starts)


def find_leaks(
    docs: DataFrame, items: list[tuple[int, str | None, str | None]], min_cosine: float = 0.5,
    min_overlap: float = 0.75, min_paraphrase: float = 0.55, min_words: int = 5,
) -> DataFrame:
    """Pairs (doc_id, item_id) of texts that hold a benchmark text (item_id, text, answer).

    ``overlap`` is the share of the benchmark text's words found in order in one
    passage.  From ``min_overlap`` it is a leak; from ``min_paraphrase`` it is one
    if the answer's words are there too (without an answer, the text's last
    sentence).  Where no stretch of about the text's length holds that many words, they
    must also have a ``cosine`` of ``min_cosine`` to the text.  It compares only words of
    the text itself, so neither the words around it nor other benchmark texts lower it.
    Benchmark texts under ``min_words`` words never match, nor do null and empty texts.
    For a text in several parts the strongest counts.
    """
    benchmark = Benchmark([i for i in items if len((i[1] or "").split()) >= min_words])
    spark = docs.sparkSession
    if not benchmark.parts:
        return spark.createDataFrame([], MATCHES)
    frequencies, texts = document_frequencies(docs, benchmark)
    idf = np.log((texts + 1) / (frequencies + 0.5)).clip(min=0.01)
    signals = Signals(benchmark, frequencies, min(min_paraphrase, min_overlap))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, SLICE)):
            words = split_words(batch.column(1))
            if not len(words.codes):
                continue
            hashes, sizes = words.hashes(), np.diff(words.starts)
            counts = np.where(sizes == 0, 0, np.maximum(1, -(-(sizes - PART) // STRIDE)))
            before = np.cumsum(counts) - counts  # passages of earlier texts
            text, place = np.repeat(np.arange(len(sizes)), sizes), _within(sizes)
            first = before[text] + np.clip((place - PASSAGE) // STRIDE + 1, 0, counts[text] - 1)
            last = before[text] + np.minimum(place // STRIDE, counts[text] - 1)
            passage, part = signals.candidates(benchmark.terms(hashes)[words.codes], first, last)
            kept, begins = np.unique(passage, return_index=True)
            owner = np.repeat(np.arange(len(sizes)), counts)[kept]
            starts = words.starts[owner] + (kept - before[owner]) * STRIDE
            ends = np.minimum(starts + PASSAGE, words.starts[owner + 1])
            held = [hashes[words.codes[s:e]].view(np.int64) for s, e in zip(starts, ends)]
            parts = pa.ListArray.from_arrays(pa.array(np.append(begins, len(part)), pa.int32()), pa.array(part, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(held, pa.list_(pa.int64())), parts], names=["doc_id", "words", "parts"]
            )

    schema = "doc_id long, words array<long>, parts array<long>"
    passages = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema), "passages")
    basis = latent_basis(passages, benchmark, idf)

    def place(parts: list[np.ndarray]) -> np.ndarray:
        points = _times(*_vectors(benchmark, parts, idf), basis, len(parts))
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)

    targets = place(benchmark.parts)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, common = [], []
            for doc, words, parts in zip(batch.doc_id, batch.words, batch.parts):
                held = np.array(words, np.int64).view(np.uint64)
                for k in parts:
                    part, answer = benchmark.parts[k], benchmark.answers[k]
                    overlap = common_subsequence(part, held) / len(part)
                    if overlap < min(min_paraphrase, min_overlap):
                        continue
                    answered = len(answer) > 0 and common_subsequence(answer, held) == len(answer)
                    least = min(min_paraphrase, min_overlap) if answered else min_overlap
                    if overlap >= least:
                        compact = compact_subsequence(part, held) >= least * len(part)
                        out.append((doc, benchmark.items[k], k, overlap, answered, compact))
                        common.append(held[np.isin(held, part)])
            found = pd.DataFrame(out, columns=["doc_id", "item_id", "part", "overlap", "answered", "compact"])
            found["cosine"] = (place(common) * targets[found.part.to_numpy(int)]).sum(axis=1)
            yield found.loc[found.compact.astype(bool) | (found.cosine >= min_cosine), ["doc_id", "item_id", "cosine", "overlap", "answered"]]

    return passages.mapInPandas(match, MATCHES).groupBy("doc_id", "item_id").agg(
        F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"), F.max("answered").alias("answered")
    )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, block: int = 5000) -> DataFrame:
    """``find_leaks`` for a benchmark table of any size, ``block`` of its texts at a time.
    The table has item_id and text, and may have an answer."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    found, items = None, []
    for row in benchmark.select("item_id", "text", answer.alias("answer")).where("text is not null").toLocalIterator():
        items.append(tuple(row))
        if len(items) == block:
            leaks = find_leaks(docs, items)
            found, items = leaks if found is None else found.unionByName(leaks), []
    if items or found is None:
        leaks = find_leaks(docs, items)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark texts, with the texts they hold."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
