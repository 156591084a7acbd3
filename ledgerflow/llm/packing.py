"""Packing documents into training sequences of fixed length.

Every token ends up in exactly one sequence, and only the very end of the corpus is
padded or cut small; the question is which documents have to be cut.  Whole sequences
are taken off long documents first.  What is left of each document is packed uncut
where possible, which is the cutting-stock problem: find patterns (so many documents of
this length, so many of that) that fill a sequence, and how often to use each.  The
lengths are counted in classes, so the problem stays small however many documents
there are.  A linear program chooses the patterns; new ones are generated as long as a
knapsack over the current prices finds one that pays.  Documents are ranked within
their class and take the patterns' places in that order.  Those beyond the last place
are laid end to end and cut to fill the gaps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.tables import read_table, stored
from ledgerflow.operators.running import overlaps, with_running

KNOWN_WORDS = 400_000  # remembered by a worker: some 30 MB
SLICE = 1 << 23  # bytes of text that are encoded at once
_encoders: dict[str, "WordIds"] = {}


class WordIds:
    """Ids of texts for a lower-casing tokenizer that drops white space and never joins
    letters with marks: each different word is encoded once, and the first words seen
    stay known."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.words, self.sizes, self.ids = pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, "<u4")

    def split(self, texts: pa.Array) -> pa.ListArray:
        """The texts' words, with sentence marks apart, so that fewer differ."""
        texts = pc.fill_null(texts, "")
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), "([a-z])([.,;:!?])", r"\1 \2")
        apart = pc.replace_substring_regex(apart, "([.,;:!?])([a-z])", r"\1 \2")
        # The names of special tokens, as in <|name|>, stay as they are written.
        return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, apart))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, each text closed by ``end_id``, and where each text ends."""
        words = self.split(texts)
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        found = words.flatten().dictionary_encode()
        known = pc.index_in(found.dictionary, value_set=self.words)
        missing = known.is_null().to_numpy(zero_copy_only=False)
        new = found.dictionary.filter(known.is_null())
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)]
        new_sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        new_ids = np.fromiter(chain.from_iterable(lists), "<u4", int(new_sizes.sum()))

        place = known.fill_null(0).to_numpy().astype(np.int64)
        place[missing] = len(self.words) + np.arange(len(new))
        sizes = np.concatenate([self.sizes, new_sizes, [1]])
        held = np.concatenate([self.ids, new_ids, np.array([end_id], "<u4")])
        codes = np.insert(place[found.indices.to_numpy()], offsets[1:], len(sizes) - 1)
        ends = np.cumsum(sizes[codes])
        first = (np.cumsum(sizes) - sizes)[codes] - (ends - sizes[codes])
        ids = held[np.repeat(first, sizes[codes]) + np.arange(ends[-1] if len(ends) else 0)]

        kept = max(0, min(len(new), KNOWN_WORDS - len(self.words)))
        if kept:
            self.words = pa.concat_arrays([self.words, new[:kept]])
            self.ids = np.append(self.ids, new_ids[: new_sizes[:kept].sum()])
            self.sizes = np.append(self.sizes, new_sizes[:kept])
        return ids, ends[offsets[1:] + np.arange(len(offsets) - 1)]


def text_slices(batch: pa.RecordBatch, size: int = SLICE, column: int = 1) -> Iterator[pa.RecordBatch]:
    """The batch in slices of whole texts, each of about ``size`` bytes of the column."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Each document's ids in blocks of ``length``, the last one shorter unless it is full.

    Returns doc_id, row (a number of its own for each document), start, n, doc_tokens
    and ids (little-endian unsigned 32-bit).  A null text counts as empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordIds(tokenizer)
        row = TaskContext.get().partitionId() << 40
        for batch in (part for whole in batches for part in text_slices(whole)):
            ids, ends = _encoders[tokenizer].encode(batch.column(1), end_id)
            sizes = np.diff(ends, prepend=0)
            blocks = -(-sizes // length)
            of = np.repeat(np.arange(len(sizes)), blocks)
            starts = (np.arange(len(of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * length
            counts = np.minimum(length, sizes[of] - starts)
            bounds = np.append(0, np.cumsum(counts)) * 4
            data = pa.Array.from_buffers(pa.large_binary(), len(of), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(of)), "row": row + of, "start": starts, "n": counts,
                "doc_tokens": sizes[of], "ids": data.cast(pa.binary()),
            })
            row += len(sizes)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, row long, start long, n long, doc_tokens long, ids binary"
    )


def best_pattern(prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many items of each size 1, 2, 3 ... to take for the highest sum of prices
    within ``capacity`` (an unbounded knapsack, solved for every smaller capacity first)."""
    worth, chosen = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for c in range(1, capacity + 1):
        options = worth[c - np.arange(1, min(c, len(prices)) + 1)] + prices[:c]
        best = int(np.argmax(options))
        if options[best] > worth[c - 1]:
            worth[c], chosen[c] = options[best], best + 1
        else:
            worth[c] = worth[c - 1]
    pattern, c = np.zeros(len(prices), int), capacity
    while c > 0:
        if chosen[c]:
            pattern[chosen[c] - 1] += 1
        c -= max(1, chosen[c])
    return pattern


def find_patterns(demand: np.ndarray, capacity: int, most_rounds: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, so that few sequences hold all items.

    ``demand[i]`` items have size i + 1.  Column generation: the linear program over
    the patterns known so far gives each size a price; the best pattern at these prices
    enters while it is worth more than the sequence it fills.  The answer is rounded
    down, and then single copies are added while their items last, so a few items may
    be left over.  Stopping after ``most_rounds`` leaves a valid, less tight answer.
    """
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return np.zeros((0, len(demand)), int), np.zeros(0, int)
    columns = np.diag(capacity // (sizes + 1)).astype(float)  # to start with, patterns of one size each
    for _ in range(most_rounds):
        prices = np.zeros(len(demand))
        prices[sizes] = np.linalg.solve(columns.T, np.ones(len(sizes)))
        entering = best_pattern(np.maximum(prices, 0), capacity)[sizes].astype(float)
        if prices[sizes] @ entering <= 1 + 1e-9:
            break
        use, change = np.linalg.solve(columns, np.c_[demand[sizes], entering]).T
        steps = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        columns[:, int(np.argmin(steps))] = entering
    use = np.maximum(np.linalg.solve(columns, demand[sizes].astype(float)), 0)
    patterns = np.zeros((len(sizes), len(demand)), int)
    patterns[:, sizes] = np.rint(columns.T).astype(int)
    times = np.floor(use + 1e-9).astype(int)
    left = demand - times @ patterns
    for p in np.argsort(times - use, kind="stable"):
        if (patterns[p] <= left).all():
            times[p] += 1
            left = left - patterns[p]
    short = np.flatnonzero(left < 0)  # rounding errors of the solver at huge counts
    for size in short:
        for p in np.flatnonzero(patterns[:, size]):
            drop = min(times[p], -(left[size] // patterns[p, size])) if left[size] < 0 else 0
            times[p] -= drop
            left = left + drop * patterns[p]
    return patterns, times


def place_table(patterns: np.ndarray, times: np.ndarray, most: int) -> list[tuple[int, ...]]:
    """Which ranks of each class go where: rows (class, first rank, rank after the last,
    items a sequence takes, first sequence, first place in it).

    At most ``most`` sequences are used, those of the fullest patterns.
    """
    fill = patterns @ np.arange(1, patterns.shape[1] + 1)
    rows, ranks, sequence = [], np.zeros(patterns.shape[1], int), 0
    for p in np.argsort(-fill, kind="stable"):
        copies = int(min(times[p], most - sequence))
        place = 0
        for c in np.flatnonzero(patterns[p]) if copies else []:
            each = int(patterns[p, c])
            rows.append((int(c), int(ranks[c]), int(ranks[c]) + copies * each, each, sequence, place))
            ranks[c] += copies * each
            place += each
        sequence += copies
    return rows


def pack(blocks: DataFrame, length: int = 2048, step: int = 16) -> DataFrame:
    """Where each token goes: the pieces of the documents in ``blocks`` (see ``token_blocks``).

    Returns row, start, n, sequence_id and offset.  All sequences are full but the last
    few: the rest of the corpus makes sequences whose lengths are powers of two, which
    need no padding.  ``step`` is the width of a length class; narrower classes leave
    smaller gaps to fill by cutting and make the linear program larger.
    """
    spark = blocks.sparkSession
    whole = with_running(
        blocks.where(F.col("n") == length).select("row", "start", "n", F.lit(1).alias("one")), [], ["row", "start"], sums={"i": "one"}
    )
    rests = blocks.where(F.col("n") < length).select("row", "start", "n", F.floor((F.col("n") - 1) / step).cast("int").alias("class"))
    histogram = rests.groupBy("class").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("tokens")).collect()  # a row a class
    demand = np.zeros(-(-length // step), int)
    for r in histogram:
        demand[r["class"]] = r["rows"]
    tokens = sum(r["tokens"] for r in histogram)
    full, tail = divmod(tokens, length)
    places = place_table(*find_patterns(demand, length // step), full)

    ranked = with_running(rests.withColumn("one", F.lit(1)), ["class"], ["n", "row"], sums={"rank": "one"})
    ranked = ranked.select("row", "start", "n", "class", (F.col("rank") - 1).alias("rank"))
    schema = "class int, first long, after long, each long, sequence long, place long"
    # At most one row for each pair of a pattern and a class in it, and no more patterns than classes.
    table = F.broadcast(spark.createDataFrame(places, schema))
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("after"))
    placed = ranked.join(table, (ranked["class"] == table["class"]) & inside, "left").select(
        "row", "start", "n",
        (F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))).alias("sequence_id"),
        (F.col("place") + (F.col("rank") - F.col("first")) % F.col("each")).alias("place"),
    )
    placed = stored(placed, "packed-places")
    # A sequence holds at most length / step + 1 documents, so these windows stay small.
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    uncut = placed.where("sequence_id is not null").withColumn("offset", F.sum("n").over(before) - F.col("n"))

    used = max((sequence + (after - first) // each for _, first, after, each, sequence, _ in places), default=0)
    gaps = uncut.groupBy("sequence_id").agg(F.sum("n").alias("at")).withColumn("n", length - F.col("at")).where("n > 0")
    unused = spark.range(used, full).select(
        F.col("id").alias("sequence_id"), F.lit(0).cast("long").alias("at"), F.lit(length).cast("long").alias("n")
    )
    powers = [1 << b for b in reversed(range(tail.bit_length())) if tail >> b & 1]
    last = spark.createDataFrame([(full + i, 0, n) for i, n in enumerate(powers)], "sequence_id long, at long, n long")
    loose = placed.where("sequence_id is null").select("row", F.col("start").alias("at"), "n")

    def end_to_end(parts: DataFrame, by: str) -> DataFrame:
        return with_running(parts, [], [by], sums={"end": "n"}).withColumn("start", F.col("end") - F.col("n"))

    # As many loose tokens as there is room: laid end to end, both lines have the same length.
    room = end_to_end(gaps.unionByName(unused).unionByName(last), "sequence_id")
    cut = overlaps(end_to_end(loose, "row"), room, []).select(
        F.col("left.row").alias("row"),
        (F.col("left.at") + F.col("start") - F.col("left.start")).alias("start"),
        (F.col("end") - F.col("start")).alias("n"),
        F.col("right.sequence_id").alias("sequence_id"),
        (F.col("right.at") + F.col("start") - F.col("right.start")).alias("offset"),
    )
    whole = whole.select("row", "start", "n", (full + len(powers) + F.col("i") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(uncut.select(whole.columns)).unionByName(cut)


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, step: int = 16) -> DataFrame:
    """Tokenize and pack ``docs`` (doc_id, text; other columns are ignored).

    Returns a row for each piece: doc_id, start (the document's ids before it), length,
    doc_tokens, sequence_id, offset (the sequence's ids before it) and ids.  Every
    document has at least its end id, null and empty texts only that.  Rows with the
    same doc_id are packed as documents of their own.
    """
    blocks = stored(token_blocks(docs, tokenizer, end_id, length), "token-blocks")
    pieces = pack(blocks.select("row", "start", "n"), length, step)
    # A block is cut into few pieces, so its ids are not repeated often.
    pieces = pieces.withColumns({"block": F.floor(F.col("start") / length) * length, "length": F.col("n")})
    held = blocks.withColumnRenamed("start", "block").drop("n")
    skipped = F.col("start") - F.col("block")
    return pieces.join(held, ["row", "block"]).select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset",
        F.substring("ids", (4 * skipped + 1).cast("int"), (4 * F.col("length")).cast("int")).alias("ids"),
    )


def document_packing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; the pieces with checksums of their ids.

    ``tokenizers`` is the folder of the vocabulary, by default that in TOKENIZER_DIR."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packed_pieces(read_table(spark, folder, "documents"), vocabulary, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
