"""Choosing the documents that look most like a target collection.

Importance resampling: a text's features are its runs of one to three words, hashed
into buckets.  A bucket's gain is the logarithm of how much more frequent it is in the
target than in the corpus, and a text's weight is the sum of its features' gains.
Noise with a Gumbel distribution is added to the weights; the highest sums are then a
sample drawn without replacement in proportion to the importance of each text.

Words are found on UTF-8 bytes: one table of 256 bytes lower-cases A-Z and turns every
ASCII byte that is neither a letter nor a digit into a space.  The checksum of a run is
that of the shorter run before it, continued over the next word.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_table, stored
from ledgerflow.operators.running import with_running

ALNUM = b"0123456789abcdefghijklmnopqrstuvwxyz"
TABLE = bytes(c if c >= 0x80 or c in ALNUM else 0x20 for c in bytes(range(256)).lower())
PART = 1 << 20  # bytes of a text that are split into words at once


def word_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in parts of about ``PART`` bytes.  Each part but the first
    repeats the last two words before it, so that no run of words is cut."""
    at, last = 0, []
    blank = text.translate(TABLE)
    while at < len(blank):
        end = blank.find(b" ", at + PART)
        end = len(blank) if end < 0 else end
        words = last + blank[at:end].split()
        yield words
        at, last = end, words[-2:]


def count_features(text: bytes) -> tuple[Counter, int]:
    """How often each checksum of a run of one to three words occurs, and the number of words."""
    counts, n_words = Counter(), 0
    for words in word_parts(text):
        repeated = 0 if n_words == 0 else min(2, n_words)
        later = [b" " + word for word in words]
        one = list(map(zlib.crc32, words))
        two = list(map(zlib.crc32, later[1:], one))
        three = map(zlib.crc32, later[2:], two)
        # Runs that lie within the repeated words were counted with the part before.
        counts.update(chain(one[repeated:], two[max(0, repeated - 1) :], three))
        n_words += len(words) - repeated
    return counts, n_words


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Features of all texts per bucket: one number for each of the ``buckets``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for text in frame.text:
                counts, _ = count_features(bytes(text))
                np.add.at(total, np.fromiter(counts, np.int64, len(counts)) % buckets, np.fromiter(counts.values(), np.int64, len(counts)))
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    parts = texts.select(F.encode("text", "UTF-8").alias("text")).where("text is not null").mapInPandas(count, "bucket long, n long")
    found = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # at most ``buckets`` rows
    total = np.zeros(buckets, np.int64)
    total[found.bucket.to_numpy(np.int64)] = found.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its smoothed frequency in the target over
    that in the corpus, rounded down."""
    n, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in zip(corpus.astype(float), target.astype(float))],
        np.int64,
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words.

    ``docs`` has doc_id and text, ``target`` has text; other columns are ignored.
    Returns each document's doc_id, n_features, weight, score and rank: 1, 2, 3 ... for
    those drawn, highest score first and smaller id first among equals, else null.
    Null and empty texts have no features and weight 0.  Rows with the same id and
    text are ranked one after the other.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame.pop("text"):
                counts, n_words = count_features(bytes(text or b""))
                times = np.fromiter(counts.values(), np.int64, len(counts))
                found = np.fromiter(counts, np.int64, len(counts)) % buckets
                rows.append((int(times.sum()), int((gains[found] * times).sum()), n_words))
            noise = [math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))) for h in frame.pop("draw")]
            frame[["n_features", "weight", "n_words"]] = np.array(rows, np.int64).reshape(-1, 3)
            frame["score"] = frame.weight + np.array(noise, np.int64)
            yield frame

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    rows = docs.select(F.col("doc_id").cast("long"), F.encode("text", "UTF-8").alias("text"), draw.cast("long").alias("draw"))
    weighed = stored(rows.mapInPandas(weigh, "doc_id long, n_features long, weight long, n_words long, score long"), "importance")

    able = weighed.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    ranked = with_running(
        able.withColumns({"below": -F.col("score"), "one": F.lit(1)}), [], ["below", "doc_id"], sums={"rank": "one"}
    ).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = weighed.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(rest.columns).unionByName(rest).drop("n_words")


def document_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of all documents that is most like the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
