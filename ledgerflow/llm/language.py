"""Language identification with a byte convolutional network.

Filters two, three and four bytes wide slide over windows of 512 bytes; the
largest response of each filter in a window goes to a softmax layer.  The
network is trained in numpy on a sample of labelled texts.  Applied to a text,
it reads all its windows and averages their probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import id_remainder, read_table, with_fields

WINDOW = 512
WIDTHS = (2, 3, 4)
UNDETERMINED = "und"


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts cut into rows of ``WINDOW`` bytes, the last padded with zeros; the
    text each row belongs to; and the number of its bytes."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], dtype=np.int64)
    rows = np.zeros((counts.sum(), WINDOW), np.uint8)
    flat, at = rows.reshape(-1), 0
    sizes = np.full(len(rows), WINDOW)
    for text, count in zip(texts, counts):
        flat[at * WINDOW : at * WINDOW + len(text)] = np.frombuffer(text, np.uint8)
        at += count
        if count:
            sizes[at - 1] = len(text) - (count - 1) * WINDOW
    return rows, np.repeat(np.arange(len(texts)), counts), sizes


@dataclass
class ByteNetwork:
    """``filters[w][j]`` holds, for each byte, the response of every filter of
    width ``w`` to that byte at its place ``j``."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], channels: int = 12, seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        filters = {w: rng.normal(0, 0.3, (w, 256, channels)).astype(np.float32) for w in WIDTHS}
        output = rng.normal(0, 0.1, (channels * len(WIDTHS), len(languages))).astype(np.float32)
        return cls(languages, filters, output, np.zeros(len(languages), np.float32))

    def pair_tables(self) -> dict[tuple[int, int], np.ndarray]:
        """Responses to two neighbouring bytes at once, to halve the look-ups."""
        return {
            (w, j): (f[j][None, :, :] + f[j + 1][:, None, :]).reshape(65536, -1)
            for w, f in self.filters.items() for j in range(0, w - 1, 2)
        }

    def responses(self, rows: np.ndarray, pairs: dict[tuple[int, int], np.ndarray]) -> list[np.ndarray]:
        """For each width, responses of shape (rows, places, filters)."""
        codes = rows[:, :-1].astype(np.int32) | (rows[:, 1:].astype(np.int32) << 8)
        out = []
        for w, f in self.filters.items():
            places = WINDOW - w + 1
            total = pairs[w, 0].take(codes[:, :places], axis=0)
            if w == 3:
                total += f[2].take(rows[:, 2:], axis=0)
            elif w == 4:
                total += pairs[w, 2].take(codes[:, 2 : 2 + places], axis=0)
            out.append(total)
        return out

    def probabilities(self, rows: np.ndarray, step: int = 64) -> np.ndarray:
        pairs, out = self.pair_tables(), [np.zeros((0, len(self.languages)), np.float32)]
        for at in range(0, len(rows), step):
            pooled = np.concatenate([r.max(axis=1) for r in self.responses(rows[at : at + step], pairs)], axis=1)
            out.append(_softmax(np.maximum(pooled, 0) @ self.output + self.bias))
        return np.concatenate(out)

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 4, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the cross-entropy; only the place that won the pooling passes a gradient on."""
        rng = np.random.default_rng(11)
        weights = [*self.filters.values(), self.output, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), batch):
                x, y = rows[order[at : at + batch]], labels[order[at : at + batch]]
                responses = self.responses(x, self.pair_tables())
                places = [r.argmax(axis=1) for r in responses]
                pooled = np.concatenate([np.take_along_axis(r, p[:, None, :], 1)[:, 0] for r, p in zip(responses, places)], 1)
                hidden = np.maximum(pooled, 0)
                delta = _softmax(hidden @ self.output + self.bias)
                delta[np.arange(len(y)), y] -= 1
                delta /= len(y)
                back = (delta @ self.output.T) * (pooled > 0)
                gradients = []
                for k, (w, f) in enumerate(self.filters.items()):
                    gradient, n = np.zeros_like(f), f.shape[2]
                    part, filters = back[:, k * n : (k + 1) * n], np.arange(n)[None, :]
                    for j in range(w):
                        np.add.at(gradient[j], (np.take_along_axis(x, places[k] + j, 1), filters), part)
                    gradients.append(gradient)
                gradients += [hidden.T @ delta, delta.sum(axis=0)]
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(labelled: DataFrame, texts_per_language: int = 400) -> ByteNetwork:
    """Learn from rows (text, lang), about ``texts_per_language`` of each language,
    chosen by a hash of the text.  Rows with a null or empty field are left out."""
    rows = labelled.where("length(text) > 0 and lang is not null").select("text", "lang")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return ByteNetwork.new([UNDETERMINED])
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, texts_per_language / n)])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Up to four windows spread over each text, and a short piece for short texts."""
        for batch in batches:
            out = []
            for text, lang in zip(batch.text, batch.lang):
                data = text.encode()
                last = max(0, len(data) - WINDOW)
                starts = sorted({last * k // 3 for k in range(4)})
                out += [(data[s : s + WINDOW], lang) for s in starts]
                out.append((data[starts[-1] : starts[-1] + 24 + len(data) % 100], lang))
            yield pd.DataFrame(out, columns=["window", "lang"])

    sample = chosen.mapInPandas(cut, "window binary, lang string").toPandas().sort_values(["lang", "window"])
    network = ByteNetwork.new(languages)
    if len(sample):
        windows, _, _ = windows_of([bytes(w) for w in sample.window])
        network.train(windows, np.searchsorted(languages, sample.lang.to_numpy(dtype=str)))
    return network


def identify(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``; columns of these names
    are replaced.  Null texts and texts without a letter get "und" with score 0."""
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = batch.column(at).to_pylist()
                lettered = [t is not None and any(map(str.isalpha, t)) for t in texts]
                windows, owner, sizes = windows_of([t.encode() if ok else b"" for t, ok in zip(texts, lettered)])
                sums = np.zeros((len(texts), len(network.languages)))
                np.add.at(sums, owner, network.probabilities(windows) * sizes[:, None])
                best, total = sums.argmax(axis=1), np.maximum(sums.sum(axis=1), 1e-12)
                names = [network.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
                scores = np.where(lettered, sums.max(axis=1) / total, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1))],
                    names=[*batch.schema.names, "lang_pred", "score"],
                )

    return docs.mapInArrow(predict, with_fields(docs.schema, "lang_pred string, score double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; ``held_out`` marks those never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    network = train_network(docs.where(~held_out).select("text", "lang"))
    return identify(docs.select("doc_id", "text"), network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
