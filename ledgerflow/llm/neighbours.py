"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes, the signs after rotations learned on a sample.
Codes are cut into bytes and each byte position is indexed.  A query looks up
every code within its Hamming radius: such a code must differ from the query's
by at most radius / positions bits in some byte, so only buckets that near are
probed.  The codes found are ranked by the exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_table

BYTE_DISTANCE = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None, :])


@dataclass
class BinaryCodes:
    """Projections whose signs are the bits, and a sample that tells how far to search.

    Rows are extended by one component that gives all of them the norm ``largest``;
    the inner product with a query then orders them as the angle does.
    """

    projections: np.ndarray
    largest: float
    sample: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, largest: float, rotations: int = 4, rounds: int = 20) -> BinaryCodes:
        data = _extend(sample, largest)
        size = data.shape[1]
        _, _, axes = np.linalg.svd(data, full_matrices=False)
        reduced = data @ axes.T
        parts = []
        for seed in range(rotations):
            turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[0],) * 2))
            for _ in range(rounds):  # turn the axes so that the signs lie close to the vectors
                u, _, v = np.linalg.svd(reduced.T @ np.sign(reduced @ turn))
                turn = u @ v
            parts.append(axes.T @ turn)
        projections = np.concatenate(parts, axis=1)
        return cls(projections[:, : projections.shape[1] // 8 * 8] if size >= 8 else np.tile(projections, 8), largest, sample)

    def encode(self, extended: np.ndarray) -> np.ndarray:
        return np.packbits(extended @ self.projections > 0, axis=1)

    def radii(self, queries: np.ndarray, k: int, margin: float) -> np.ndarray:
        """Hamming radius that holds vectors as near as the ``k``-th nearest of the
        sample, with ``margin`` standard deviations to spare."""
        bits = self.projections.shape[1]
        norms = np.linalg.norm(queries, axis=1)
        if len(self.sample) <= k:
            return np.full(len(queries), bits)
        products = np.partition(queries @ self.sample.T, -k - 1, axis=1)[:, -k - 1]  # the query itself may be in the sample
        share = np.arccos(np.clip(products / norms / self.largest, -1, 1)) / math.pi
        return np.minimum(bits, np.ceil(bits * share + margin * np.sqrt(bits * share * (1 - share)) + 2)).astype(int)


def _extend(vectors: np.ndarray, largest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(0, largest**2 - (vectors**2).sum(axis=1)))
    return np.concatenate([vectors, rest[:, None]], axis=1)


class CodeIndex:
    """For each byte position, the rows ordered by that byte of their code."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.words = np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))).view(np.uint64)
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.ends = [np.cumsum(np.bincount(column, minlength=256)) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        reach = radius // len(code)
        near = [np.flatnonzero(BYTE_DISTANCE[byte] <= reach) for byte in code]
        if sum(map(len, near)) >= 128:  # so many buckets hold every row several times over
            rows = np.arange(len(self.codes))
        else:
            found = np.zeros(len(self.codes), bool)
            for order, ends, buckets in zip(self.rows, self.ends, near):
                for b in buckets:
                    found[order[ends[b - 1] if b else 0 : ends[b]]] = True
            rows = np.flatnonzero(found)
        word = np.pad(code, (0, -len(code) % 8)).view(np.uint64)
        return rows[np.bitwise_count(self.words[rows] ^ word).sum(axis=1) <= radius]


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null or zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def nearest(
    rows: DataFrame, queries: DataFrame, k: int = 20, sample_rows: int = 8000, margin: float = 2.0,
    row_block: int = 65_536, query_block: int = 4096,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, except its own.

    Both frames have columns id and vector; all vectors have one length, and
    unusable ones take no part.  The codes are learned from about
    ``sample_rows`` rows; every row is indexed.  Blocks of queries meet blocks of
    rows, so a task holds one block of each.  Returns query_id, rank, id, score;
    equal scores are ranked by id.
    """
    rows, queries = usable(rows, "vector"), usable(queries, "vector")
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    total, largest = rows.agg(F.count("*"), F.sqrt(F.max(norm))).first()
    share = min(1.0, sample_rows / max(total, 1))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).orderBy("id").toPandas().vector
    sample = np.array(chosen.tolist() or [[1.0]], dtype=np.float64)
    codes = BinaryCodes.learn(sample, largest or 1.0)
    row_blocks = max(1, -(-total // row_block))
    query_blocks = max(1, -(-queries.count() // query_block))

    def block(column: str, n: int):
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    left = queries.withColumn("q", block("id", query_blocks)).withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    right = rows.withColumn("r", block("id", row_blocks)).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def search(wanted: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(wanted) and len(stored):
            stored = stored.sort_values("id")
            ids, vectors = stored.id.to_numpy(), np.array(stored.vector.tolist(), dtype=np.float64)
            index = CodeIndex(codes.encode(_extend(vectors, codes.largest)))
            points = np.array(wanted.vector.tolist(), dtype=np.float64)
            turned = codes.encode(np.pad(points, ((0, 0), (0, 1))))
            for query, point, code, radius in zip(wanted.id, points, turned, codes.radii(points, k, margin)):
                found = index.within(code, radius)
                found = found[ids[found] != query]
                scores = (vectors[found] * point).sum(axis=1)
                if len(found) > k:
                    kept = scores >= np.partition(scores, -k)[-k]
                    found, scores = found[kept], scores[kept]
                best = np.lexsort((ids[found], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query, "id": ids[found[best]], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = left.groupBy("r", "q").cogroup(right.groupBy("r", "q")).applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows, rows.where("id % 20 = 0")).withColumnRenamed("id", "vec_id")
