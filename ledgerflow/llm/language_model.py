"""Scoring texts with an interpolated modified Kneser-Ney model of three words.

Spark counts all runs of three words of the training texts and deals them to buckets by
their middle word; those of a very frequent middle word are split further by the last.  The task of a bucket keeps its counts as sorted arrays of hashes
and numbers in the session's shared folder; workers map these files into memory to score.
Nothing is left out, so the model grows with the texts, and none of it passes through
Spark's driver.  Words that training has not seen are spelled by a table of letters, whose
size is fixed, so that every text has a probability.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.packing import text_slices
from ledgerflow.llm.tables import id_remainder, read_table
from ledgerflow.llm.words import Words, mix, split_words
from ledgerflow.session import run_id, shared_folder

END, START = np.uint64(0), np.uint64(1)  # stand for a text's end and for what is before it
SLICE = 3 << 22  # bytes of text counted or scored at once
BUCKET = 1 << 24  # bytes of training text for each bucket
TRIPLES, PAIRS, WORDS, AFTER_ONE, AFTER_TWO = "triples", "pairs", "words", "after_one", "after_two"
AFTER_FREQUENT = "after_frequent"  # as AFTER_TWO, where the second word is very frequent
SUMS = (WORDS, AFTER_ONE, AFTER_FREQUENT)
CELLS = 4096  # counters that find very frequent words
BEGIN = mix(np.array([START]), np.array([START]))[0]  # what is before a text's first word
LETTERS = 257  # bytes from 1, and 0 for the end of a word


def letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as symbols, white space ending words, and for each what is before it in its
    word: the last byte and five bits of the one before that."""
    symbols = np.where((data == 32) | ((data >= 9) & (data <= 13)), 0, data.astype(np.int32) + 1)
    last = np.append(np.int32(0), symbols[:-1])
    second = np.where(last > 0, np.append(np.int32(0), last[:-1]), 0)
    return symbols, last * 32 + second % 32


def letter_table(training: DataFrame) -> tuple[np.ndarray, int, np.ndarray]:
    """log10 of each symbol after each beginning, the number of bytes of all texts, and how
    often words of each cell stand in the first slice of every task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, words = np.zeros(LETTERS * 32 * LETTERS + CELLS, np.int64), None
        for batch in (part for whole in batches for part in text_slices(whole, SLICE, 0)):
            joined = "\n".join(pc.ascii_lower(pc.fill_null(batch.column(0), "")).to_pylist()) + "\n"
            symbols, before = letters(np.frombuffer(joined.encode(), np.uint8))
            found += np.bincount(before * LETTERS + symbols, minlength=len(found))
            if words is None:
                words = Tokens(split_words(batch.column(0)))
                found[-CELLS:] += np.bincount((words.v % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": found[cells]})

    # At most one row for each cell of the table, whatever the number of texts.
    rows = training.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LETTERS * 32 * LETTERS + CELLS)
    counts[rows.cell.to_numpy(np.int64)] = rows.n
    table, cells = counts[:-CELLS].reshape(LETTERS, 32, LETTERS), counts[-CELLS:]
    chance = np.full(LETTERS, 1 / LETTERS)
    for counts in (table.sum((0, 1)), table.sum(1), table):
        lower = chance if counts.ndim < 3 else chance[:, None, :]
        chance = (counts + 5 * lower) / (counts.sum(-1, keepdims=True) + 5)
    return np.log10(chance).reshape(-1, LETTERS).astype(np.float32), int(table.sum()), cells


def spelling(words: pa.Array, table: np.ndarray) -> np.ndarray:
    """Probability of each word as a row of letters; the last is that of a text's end."""
    data = np.frombuffer("".join(f"{w}\n" for w in [*words.to_pylist(), ""]).encode(), np.uint8)
    symbols, before = letters(data)
    return 10.0 ** np.add.reduceat(table[before, symbols].astype(float), np.append(0, np.flatnonzero(data == 10)[:-1] + 1))


class Tokens:
    """The words of some texts, each text closed by its end, with the two words before."""

    def __init__(self, words: Words):
        self.hashes = np.append(words.hashes(), END)
        self.codes = np.insert(words.codes.astype(np.int64), words.starts[1:], len(self.hashes) - 1)
        self.sizes = np.diff(words.starts).astype(np.int64) + 1
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        places = np.arange(len(self.codes)) - (np.cumsum(self.sizes) - self.sizes)[self.text]
        self.w = self.hashes[self.codes]
        self.v = np.where(places > 0, np.roll(self.w, 1), START)
        self.u = np.where(places > 1, np.roll(self.w, 2), START)


def smallest(array: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 in the smallest type that holds them."""
    return array.astype(np.min_scalar_type(int(array.max(initial=0))))


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value: far smaller in a shuffle than a row for each item."""
    out = io.BytesIO()
    for array in arrays:
        np.save(out, smallest(array))
    return zstandard.compress(out.getvalue(), 1)


def unpack(packed: bytes, arrays: int) -> list[np.ndarray]:
    data = io.BytesIO(zstandard.decompress(packed))
    return [np.load(data) for _ in range(arrays)]


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with its places in ascending order."""
    order = np.argsort(smallest(buckets), kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


def deal(v: np.ndarray, w: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """What decides the bucket of a pair of words: the first, or both if it is very frequent."""
    return mix(v, np.where(frequent[(v % np.uint64(CELLS)).astype(np.int64)], w, v))


def count_triples(training: DataFrame, buckets: int, frequent: np.ndarray) -> DataFrame:
    """Runs of three words with their counts, packed for each slice of text and bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, SLICE, 0)):
            t = Tokens(split_words(batch.column(0)))
            _, first, n = np.unique(mix(mix(t.v, t.w), t.u), return_index=True, return_counts=True)
            order = np.lexsort((t.w[first], t.v[first]))  # equal words side by side take less room
            first, n = first[order], n[order]
            rows = []
            for bucket, at in by_bucket(deal(t.v[first], t.w[first], frequent) % np.uint64(buckets)):
                words, codes = np.unique(np.concatenate([x[first[at]] for x in (t.u, t.v, t.w)]), return_inverse=True)
                rows.append((bucket, pack(words, *np.split(codes, 3), n[at])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "packed"])

    return training.select("text").mapInArrow(count, "bucket long, packed binary")


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and for each the sums of its values."""
    found, which = np.unique(keys, return_inverse=True)
    sums = np.zeros((len(values), len(found)), np.int64)
    for row, value in zip(sums, values):
        np.add.at(row, which, value.astype(np.int64))
    return found, sums


def how_often(counts: np.ndarray) -> list[int]:
    """How many of the counts are 1, 2, 3 and 4."""
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


@dataclass
class Model:
    """Where the arrays are, and the few numbers that hold for the whole model."""

    folder: str
    buckets: int
    spelled: np.ndarray
    frequent: np.ndarray  # cells of very frequent words
    tokens: int = 0  # of the training texts
    different: int = 0
    endings: int = 0  # different pairs of words
    discounts: dict[str, list[float]] = field(default_factory=dict)
    unseen: float = 1.0  # what single words leave to spelling

    def write(self, table: str, bucket: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Keep sorted keys and their numbers; a task that runs twice writes the same."""
        for kind, array in (("keys", keys), ("values", smallest(np.atleast_2d(values)))):
            path = f"{self.folder}/{table}-{bucket}-{kind}.npy"
            own = f"{path}.{run_id()}"
            with open(own, "wb") as file:
                np.save(file, array)
            os.replace(own, path)

    def find(self, table: str, keys: np.ndarray, bucket_of: np.ndarray | None = None, columns: int = 1) -> np.ndarray:
        """The numbers of each key, 0 where it is unknown.  Sorted keys are found faster."""
        buckets = ((keys if bucket_of is None else bucket_of) % np.uint64(self.buckets)).astype(np.int32)
        order, out = np.argsort(buckets, kind="stable"), np.zeros((columns, len(keys)))
        bounds = np.searchsorted(buckets[order], np.arange(self.buckets + 1))
        for bucket in np.flatnonzero(np.diff(bounds)):
            path, rows = f"{self.folder}/{table}-{bucket}", order[bounds[bucket] : bounds[bucket + 1]]
            if os.path.exists(f"{path}-keys.npy"):
                known, values = (np.load(f"{path}-{kind}.npy", mmap_mode="r") for kind in ("keys", "values"))
                places = np.searchsorted(known, keys[rows])
                hit = places < len(known)
                hit[hit] = known[places[hit]] == keys[rows[hit]]
                out[:, rows[hit]] = values[:, places[hit]]
        return out

    def discounted(self, table: str, counts: np.ndarray) -> np.ndarray:
        return counts - np.array([0.0, *self.discounts[table]])[np.minimum(counts, 3).astype(int)]

    def interpolate(self, table: str, counts: np.ndarray, context: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Chance of words with these counts after a context, of which is known: its total
        and how many words were seen once, twice and more often after it."""
        total = np.maximum(context[0], 1)
        rest = np.where(context[0] > 0, np.array(self.discounts[table]) @ context[1:] / total, 1.0)
        return self.discounted(table, counts) / total + rest * lower

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = split_words(texts)
        t = Tokens(words)
        ending, seen = self.find(WORDS, t.hashes, columns=2)
        single = self.discounted(WORDS, ending) / max(self.endings, 1) + self.unseen * spelling(words.dictionary, self.spelled)

        pair = mix(t.v, t.w)
        triples, first, which = np.unique(mix(pair, t.u), return_index=True, return_inverse=True)
        pairs, at, of = np.unique(pair[first], return_index=True, return_inverse=True)
        at = first[at]
        befores, before = np.unique(t.v[at], return_inverse=True)
        after_one = self.find(AFTER_ONE, befores, columns=4)[:, before]
        dealt = deal(t.v[first], t.w[first], self.frequent)
        double = self.interpolate(PAIRS, self.find(PAIRS, pairs, deal(t.v[at], t.w[at], self.frequent))[0], after_one, single[t.codes[at]])
        befores, at, before = np.unique(mix(t.u[first], t.v[first]), return_index=True, return_inverse=True)
        u, v = t.u[first][at], t.v[first][at]
        after_two = self.find(AFTER_TWO, befores, deal(v, v, self.frequent), columns=4)
        rest = np.flatnonzero(after_two[0] == 0)
        after_two[:, rest] = self.find(AFTER_FREQUENT, befores[rest], columns=4)
        rest = rest[after_two[0, rest] == 0]
        after_two[:2, rest] = self.find(PAIRS, befores[rest], deal(u[rest], v[rest], self.frequent))[0] > 0  # followed only once
        after_two = after_two[:, before]
        chance = self.interpolate(TRIPLES, self.find(TRIPLES, triples, dealt)[0], after_two, double[of])

        base = np.log10((seen + 0.1) / (self.tokens + 0.1 * (self.different + 1)))[t.codes]
        per_text = {"n_known": seen[t.codes] > 0, "base_score": base, "score": np.log10(chance)[which]}
        sums = {name: np.bincount(t.text, values, minlength=len(t.sizes)) for name, values in per_text.items()}
        return {"n_tokens": t.sizes, **sums, "n_known": sums["n_known"].astype(np.int64)}


def mounted(folder: str) -> str:
    """The path of a folder that executors open like their own."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{folder} cannot be mapped into memory; name a folder that all executors have mounted")
    return parts.path


def fit(training: DataFrame, folder: str) -> Model:
    """Count the training texts and keep the model in a new folder below ``folder``."""
    spelled, size, cells = letter_table(training)
    buckets = max(64, -(-size // BUCKET))
    model = Model(f"{mounted(folder)}/language-model-{run_id()}", buckets, spelled, 2 * buckets * cells > cells.sum())
    os.makedirs(model.folder)

    def parts(table: str, keys: np.ndarray, sums: np.ndarray) -> list[tuple[int, str, bytes]]:
        return [(b, table, pack(keys[at], sums[:, at])) for b, at in by_bucket(keys % np.uint64(model.buckets))]

    def contexts(table: str, keys: np.ndarray, counts: np.ndarray) -> list[tuple[int, str, bytes]]:
        return parts(table, *summed(keys, counts, counts == 1, counts == 2, counts > 2))

    def write_contexts(table: str, bucket: int, keys: np.ndarray, sums: np.ndarray) -> None:
        """Most pairs of words are followed once; that they are known shows in the pairs."""
        kept = (sums[0] > 1) | (keys == BEGIN)
        model.write(table, bucket, keys[kept], sums[:, kept])

    def keep_grams(group: pa.Table) -> pa.Table:
        bucket, columns = group.column("bucket")[0].as_py(), []
        for packed in group.column("packed"):
            words, *codes, n = unpack(packed.as_py(), 5)
            columns.append([*[words.astype(np.uint64)[c] for c in codes], n.astype(np.int64)])
        u, v, w, n = (np.concatenate(c) for c in zip(*columns))
        pair = mix(v, w)
        triples, first, which = np.unique(mix(pair, u), return_index=True, return_inverse=True)
        counts = np.bincount(which, n).astype(np.int64)
        model.write(TRIPLES, bucket, triples, counts)
        pairs, at, of = np.unique(pair[first], return_index=True, return_inverse=True)
        different = np.bincount(of)  # words seen before each pair
        model.write(PAIRS, bucket, pairs, different)
        is_first = np.zeros(len(first), bool)
        is_first[at] = True
        split = model.frequent[(v[first] % np.uint64(CELLS)).astype(np.int64)]
        before = mix(u[first], v[first])
        whole = counts[~split]
        write_contexts(AFTER_TWO, bucket, *summed(before[~split], whole, whole == 1, whole == 2, whole > 2))
        rows = contexts(AFTER_FREQUENT, before[split], counts[split]) + contexts(AFTER_ONE, v[first][at], different)
        rows += parts(WORDS, *summed(w[first], is_first, counts))
        rows += [(bucket, f"of {t}", pack(np.array(how_often(c)))) for t, c in ((TRIPLES, counts), (PAIRS, different))]
        return pa.table([pa.array(c) for c in zip(*rows)], names=["bucket", "table", "packed"])

    def keep_sums(group: pa.Table) -> pa.Table:
        bucket, out, found = group.column("bucket")[0].as_py(), [], {table: [] for table in SUMS}
        for table, packed in zip(group.column("table").to_pylist(), group.column("packed")):
            if table in found:
                found[table].append(unpack(packed.as_py(), 2))
            else:
                out.append((table, *unpack(packed.as_py(), 1)[0].tolist()))
        for table, pieces in found.items():
            if pieces:
                keys, values = np.concatenate([k.astype(np.uint64) for k, _ in pieces]), np.concatenate([v for _, v in pieces], 1)
                keys, sums = summed(keys, *values)
                if table == WORDS:
                    out += [("of words", *how_often(sums[0])), ("of all", int(sums[0].sum()), int(sums[1].sum()), len(keys), int((sums[0] > 2).sum()))]
                (write_contexts if table == AFTER_FREQUENT else model.write)(table, bucket, keys, sums)
        return pa.table([pa.array(c) for c in zip(*out)] if out else [[]] * 5, schema=numbers)

    numbers = pa.schema([("table", pa.string()), *[(c, pa.int64()) for c in "abcd"]])
    partial = count_triples(training, model.buckets, model.frequent).groupBy("bucket").applyInArrow(keep_grams, "bucket long, table string, packed binary")
    kept = partial.groupBy("bucket").applyInArrow(keep_sums, "table string, a long, b long, c long, d long")
    totals = {r[0]: list(r[1:]) for r in kept.groupBy("table").agg(*[F.sum(c) for c in "abcd"]).collect()}
    for table in (TRIPLES, PAIRS, WORDS):
        model.discounts[table] = discounts(totals.get(f"of {table}", [0] * 4))
    model.endings, model.tokens, model.different, often = totals.get("of all", [0] * 4)
    if model.endings:
        once, twice = totals["of words"][:2]
        model.unseen = float(np.dot(model.discounts[WORDS], [once, twice, often]) / model.endings)
    return model


def discounts(n: list[int]) -> list[float]:
    """What counts of 1, 2 and more give up, from how many counts are 1, 2, 3 and 4.
    Small tables, where the estimate fails, give up at least 0.1 and leave as much."""
    ratio = n[0] / max(n[0] + 2 * n[1], 1)
    return [min(max(k - (k + 1) * ratio * n[k] / n[k - 1], 0.1), k - 0.1) if n[k - 1] else 0.5 for k in (1, 2, 3)]


def score_texts(docs: DataFrame, training: DataFrame, folder: str | None = None) -> DataFrame:
    """log10 probability of each text under a model of the training texts.

    Takes rows (doc_id, text); null texts count as empty, and other columns are ignored.
    Returns for each row doc_id, n_tokens (words and an end), n_known (tokens seen in
    training), train_tokens, base_score (single words, each count raised by 0.1) and score
    (the model).  Without training texts, all words are spelled.  ``folder`` must be
    mounted on all executors; by default it is the session's shared folder.
    """
    model = fit(training, folder or f"{shared_folder(docs.sparkSession)}/ledgerflow/llm")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, SLICE)):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), **shared.value.score(batch.column(1))})

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; ``held_out`` marks the tenth that the model has not seen."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), id_remainder("doc_id", 10) == 0
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
