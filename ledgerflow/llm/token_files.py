"""Token ids of a corpus as compressed files.

Documents are written in ascending id order.  A row of the file holds whole
documents: their ids cut into blocks of fixed size, each block transposed into
byte or bit planes (equal places of all ids side by side) and each plane
compressed with zstandard.  A chunk index says which ids each row holds.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.packing import WordIds, text_slices
from ledgerflow.llm.tables import read_table
from ledgerflow.session import run_id, shared_folder

BLOCK = 65_536
ROW = "part int, chunk int, offset long, doc_ids array<long>, counts array<long>, planes array<array<binary>>"
# Whether a text has white space beside a space, or one outside ASCII: such runs must be split as a whole.
RUNS = r"\s\s|[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
UNUSED = [chr(c) for c in [*range(0xFDD0, 0xFDF0), *range(0xE000, 0xF900)]]  # hardly ever in a text
_kept: dict[str, WordEncoder] = {}


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The planes of a block of 32-bit ids, compressed one by one."""
    parts = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = np.packbits(np.unpackbits(parts, axis=1), axis=0).T if bits else parts.T
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def from_planes(planes: list[bytes], size: int) -> np.ndarray:
    """The ``size`` ids of a block; 4 planes are byte planes, 32 are bit planes."""
    expand = zstandard.ZstdDecompressor().decompress
    parts = np.stack([np.frombuffer(expand(plane), np.uint8) for plane in planes], axis=1)
    if len(planes) == 32:
        parts = np.packbits(np.unpackbits(parts, axis=0, count=size), axis=1)
    return np.ascontiguousarray(parts).view("<u4").reshape(-1)


class WordEncoder(WordIds):
    """Ids of texts for a byte-level tokenizer, each different word encoded once.

    Such a tokenizer never joins characters across a single space, nor letters with the
    mark before or after them, so a text's ids are those of its words, each with the
    space before it.  Texts with runs of white space are encoded as a whole.
    """

    def split(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.fill_null(texts, "")
        border = next(c for c in UNUSED if not pc.any(pc.match_substring(texts, c)).as_py())
        words = pc.replace_substring(texts, " ", f"{border} ")
        words = pc.replace_substring_regex(words, "([A-Za-z])([.,;:!?])", rf"\1{border}\2")
        words = pc.replace_substring_regex(words, "([.,;:!?])([A-Za-z])", rf"\1{border}\2")
        return pc.split_pattern(pc.if_else(pc.match_substring_regex(texts, RUNS), texts, words), border)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, bits: bool = False, block: int = BLOCK, row_ids: int = 16 * BLOCK
) -> None:
    """Write rows (doc_id, text) to ``path``: folder ``ids`` with the planes and folder
    ``index`` with a row for each of its rows.  A null text counts as empty; rows
    with the same id are ordered by text.  ``row_ids`` is the number of ids after
    which a row of the file ends; a longer document has a row of its own."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _kept:
            _kept[tokenizer] = WordEncoder(tokenizer)
        part, chunk, offset = TaskContext.get().partitionId(), 0, 0
        for batch in (part for whole in batches for part in text_slices(whole)):
            ids, ends = _kept[tokenizer].encode(batch.column(1), end_id)
            counts, first, at = np.diff(ends, prepend=0), 0, 0
            while first < len(counts):
                last = max(first + 1, int(np.searchsorted(ends, at + row_ids, side="right")))
                held = ids[at : ends[last - 1]]
                planes = [to_planes(held[i : i + block], bits) for i in range(0, len(held), block)]
                row = {"part": part, "chunk": chunk, "offset": offset + at, "doc_ids": batch.column(0)[first:last].to_pylist(),
                       "counts": counts[first:last].tolist(), "planes": planes}
                yield pa.RecordBatch.from_pylist([row], schema=FILE_SCHEMA)
                first, at, chunk = last, int(ends[last - 1]), chunk + 1
            offset += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, ROW).write.option("compression", "none").parquet(f"{path}/ids")
    rows = docs.sparkSession.read.schema(ROW).parquet(f"{path}/ids").select(
        "part", "chunk", "offset", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_ids"),
        F.element_at("doc_ids", 1).alias("first_doc"), F.element_at("doc_ids", -1).alias("last_doc"),
    )
    rows.join(F.broadcast(part_starts(rows)), "part").select(
        "part", "chunk", (F.col("before") + F.col("offset")).alias("start"), "n_ids", "first_doc", "last_doc"
    ).write.parquet(f"{path}/index")


def part_starts(rows: DataFrame) -> DataFrame:
    """Ids before each part, from rows (part, n_ids): one row for each task that wrote."""
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("total"))
    return parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))


FILE_SCHEMA = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("offset", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int64())), ("planes", pa.list_(pa.list_(pa.binary()))),
])


def row_tokens(counts: list[int], planes: list[list[bytes]], block: int = BLOCK) -> list[np.ndarray]:
    """The ids of each document in a row of the file."""
    total = sum(counts)
    blocks = [from_planes(p, min(block, total - i * block)) for i, p in enumerate(planes)]
    return np.split(np.concatenate(blocks), np.cumsum(counts)[:-1])


def summarize_tokens(spark: SparkSession, path: str, block: int = BLOCK) -> DataFrame:
    """Read the files back: position, number and checksum of each document's ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                documents = row_tokens(row["counts"], row["planes"], block)
                counts = np.array(row["counts"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["start"] + np.cumsum(counts) - counts,
                    "n_tokens": counts, "ids_crc32": pa.array([zlib.crc32(ids.tobytes()) for ids in documents], pa.int64()),
                })

    parts = part_starts(spark.read.parquet(f"{path}/index"))
    rows = spark.read.schema(ROW).parquet(f"{path}/ids").join(F.broadcast(parts), "part")
    rows = rows.withColumn("start", F.col("before") + F.col("offset"))
    return rows.select("start", "doc_ids", "counts", "planes").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids below the shared folder and read them back.

    ``tokenizers`` is the folder of the vocabulary, by default that in TOKENIZER_DIR."""
    path = f"{shared_folder(spark)}/ledgerflow/llm/token-files-{run_id()}"
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read_table(spark, folder, "documents"), path, vocabulary, end_id=2)
    return summarize_tokens(spark, path)
