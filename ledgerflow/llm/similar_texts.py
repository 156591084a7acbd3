"""Exact Jaccard join of texts on word n-grams.

Each set is dealt into parts by its elements' hashes.  Sets that are similar enough
differ in fewer elements than there are parts, so some parts are the same in both.  Only
texts with an equal part are compared.  A part holds several elements: texts that merely
have common phrases seldom share one, however many texts there are.

Equal sets count as one.  Links between the others are found in two steps: each
shared part first links its texts to one of them, and then only texts that
are still apart are paired, so a group of copies never becomes all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.tables import read_table, stored
from ledgerflow.llm.words import mix, split_words

CLASS_STARTS = np.unique(1.3 ** np.arange(120) // 1).astype(np.int64)
HALF = np.uint64(32)
ODD = [f"odd{i}" for i in range(8)]  # columns of 64 parities each


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its different runs of ``words`` words; a
    shorter text is one run, a text without words has none."""
    split = split_words(texts)
    hashes = split.hashes()[split.codes] if len(split.codes) else np.zeros(0, np.uint64)
    runs = hashes
    for n in range(1, words):
        runs = mix(runs[: len(hashes) - n], hashes[n:])
    out = []
    for start, end in zip(split.starts[:-1], split.starts[1:]):
        if end - start >= words:
            out.append(np.unique(runs[start : end - words + 1]))
        else:
            whole = np.full(min(end - start, 1), end - start, np.uint64)
            for i in range(start, end):
                whole = mix(whole, hashes[i : i + 1])
            out.append(whole)
    return out


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, to hold fewer sets at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _differing(percent: int, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """In how many elements similar sets of n and m elements can differ."""
    return (100 - percent) * (n + m) // (100 + percent)


def equal_parts(elements: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of parts of sets, of which similar sets have one in common.

    Takes the elements of all sets, one set after the other, and the sets' sizes; returns
    the hashes likewise, and how many each set has.  The number of parts depends on the
    size class of the larger of two sets, so a set is also dealt for the class above if a
    similar one may lie there.  If sets dealt into k parts differ in at most d, the first
    d + 1 parts of each have one in common in any order; the order here puts large parts first.
    """
    largest = 100 * sizes // percent
    own, last = (np.searchsorted(CLASS_STARTS, n, "right") - 1 for n in (sizes, largest))
    of_set = np.repeat(np.arange(len(sizes)), sizes)
    owners, hashes = [], []
    for above in range(int((last - own).max(initial=-1)) + 1):
        dealt = (own + above <= last) & (sizes > 0)
        group = np.where(dealt, own + above, 0)
        end = CLASS_STARTS[group + 1] - 1
        most = _differing(percent, end, end)
        parts = np.where(dealt, most + 1 + (most + 7) // 8, 0)
        starts = np.cumsum(parts) - parts
        inside = dealt[of_set]
        sets, values = of_set[inside], mix(elements[inside], group[of_set[inside]].astype(np.uint64))
        place = starts[sets] + ((values >> HALF) % parts[sets].astype(np.uint64)).astype(np.int64)
        total = int(parts.sum())
        count = np.bincount(place, minlength=total)
        values = mix(values, values)
        low, high = (np.bincount(place, v.astype(np.float64), total).astype(np.uint64) for v in (values & np.uint64(0xFFFFFFFF), values >> HALF))
        owner = np.repeat(np.arange(len(sizes)), parts)
        number = (np.arange(total) - starts[owner]).astype(np.uint64) << np.uint64(8) | group[owner].astype(np.uint64)
        found = (63 - count.clip(max=63)).astype(np.uint64) << np.uint64(58) | mix(mix(low, high), number) >> np.uint64(6)
        order = np.lexsort((found, owner))
        needed = _differing(percent, sizes, np.minimum(largest, end)) + 1
        kept = order[np.arange(total) - starts[owner] < needed[owner]]
        owners.append(owner[kept])
        hashes.append(found[kept])
    owner = np.concatenate([*owners, np.zeros(0, np.int64)])
    order = np.argsort(owner, kind="stable")
    return np.concatenate([*hashes, np.zeros(0, np.uint64)])[order], np.bincount(owner, minlength=len(sizes))


def parities(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set 64-bit numbers that tell of 512 classes of elements whether it has an odd
    number of them.  Sets that differ in d elements differ in at most d of these bits, and in
    nearly d if there are far more classes."""
    classes = 64 * len(ODD)
    place = np.repeat(np.arange(len(sizes)) * classes, sizes) + (elements >> np.uint64(20) & np.uint64(classes - 1)).astype(np.int64)
    odd = np.bincount(place, minlength=classes * len(sizes)) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, len(ODD))


def fingerprints(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each text its set's size, digest, parities and parts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = shingle_sets(batch.column(1), words)
            sizes = np.array([len(e) for e in sets], np.int64)
            digests = [hashlib.blake2b(e.tobytes(), digest_size=16).digest() for e in sets]
            elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
            odd = parities(elements, sizes)
            parts, counts = equal_parts(elements, sizes, percent)
            ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(digests, pa.binary()), *map(pa.array, odd.T.copy())]
                + [pa.ListArray.from_arrays(ends, pa.array(parts.view(np.int64)))],
                names=["doc_id", "n", "digest", *ODD, "parts"],
            )

    schema = f"doc_id long, n long, digest binary, {' long, '.join(ODD)} long, parts array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, schema)


def _close(percent: int, a: str, b: str) -> Column:
    """Whether sets can be similar by their sizes and parities; the columns of each have
    the given ending."""
    n, m = F.col(f"n{a}"), F.col(f"n{b}")
    differing = sum(F.bit_count(F.col(f"{odd}{a}").bitwiseXOR(F.col(f"{odd}{b}"))) for odd in ODD)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differing <= (100 - percent) * (n + m))


def _among(docs: DataFrame, wanted: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """Texts whose id may be wanted, by a bitmap of hashed ids of fixed size (8 MB), so
    that the other texts are not shuffled."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    maps = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("map")
    )
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("map", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("long")) > 0
    return docs.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "bucket").where(marked).select("doc_id", "text")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Of the pairs (a, b), those that are similar by their whole sets."""
    left, right = (sets.select(F.col("doc_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", *ODD))) for x in "ab")
    passed = stored(pairs.join(left, "a").join(right, "b").where(_close(percent, "_a", "_b")).select("a", "b"), "candidates")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "elements"])

    wanted = passed.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = _among(docs.select(F.col("doc_id").cast("long"), "text"), wanted).join(wanted, "doc_id").dropDuplicates(["doc_id"])
    whole = stored(texts.mapInArrow(read, "doc_id long, elements array<long>"), "sets")
    left, right = (whole.select(F.col("doc_id").alias(x), F.col("elements").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return passed.join(left, "a").join(right, "b").where(100 * shared >= percent * union).select("a", "b")


def _still_apart(entries: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """The entries (doc_id, element) of elements whose texts lie in several components, with
    the component, size and parities of each text."""
    groups = connected_components(links).withColumnRenamed("id", "doc_id")
    placed = sets.select("doc_id", "n", *ODD).join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    shared = entries.select("doc_id", "element").join(placed, "doc_id")
    apart = shared.groupBy("element").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    return stored(shared.join(apart.select("element"), "element"), "still-apart")


def similar_groups(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least ``percent`` hundredths.

    Takes rows (doc_id, text) and returns doc_id, n_shingles and component_id, the
    smallest id reachable by links.  Texts without words (null, empty, only
    white space) are linked with nothing.  Repeated rows stay; an id should have one text.
    """
    every = stored(fingerprints(docs, words, percent), "fingerprints")
    sets = stored(
        every.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n", *ODD, "parts"))),
        "different-sets",
    )
    entries = sets.select("doc_id", F.explode("parts").alias("element"))

    # Of most parts one text is the only holder; the others are kept for both steps.
    centers = entries.groupBy("element").agg(F.min("doc_id").alias("a"), F.count("*").alias("texts")).where("texts > 1")
    entries = stored(entries.join(centers.select("element", "a"), "element"), "shared-parts")
    stars = entries.where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    links = stored(_verified(stars, sets, docs, words, percent), "star-links")

    members = _still_apart(entries, sets, links)
    # Components that meet at an element; where each has one text there, these are the pair.
    held = members.groupBy("element", "component").agg(
        F.count("*").alias("texts"), F.min("doc_id").alias("text"), F.min("n").alias("n"), F.max("n").alias("most"), *(F.min(c).alias(c) for c in ODD)
    )
    one, two = (held.select("element", *(F.col(c).alias(f"{c}_{x}") for c in held.columns[1:])) for x in "ab")
    sizes_fit = (100 * F.col("most_a") >= percent * F.col("n_b")) & (100 * F.col("most_b") >= percent * F.col("n_a"))
    met = one.join(two, "element").where((F.col("component_a") < F.col("component_b")) & sizes_fit)
    single = (F.col("texts_a") == 1) & (F.col("texts_b") == 1)
    pairs = met.where(single & _close(percent, "_a", "_b")).select(F.col("text_a").alias("a"), F.col("text_b").alias("b"))
    # The component with fewer texts there comes first: its texts are then compared with the
    # other's inside the join, which passes on only pairs that can be similar.
    fewer = F.col("texts_a") <= F.col("texts_b")
    a, b = F.col("component_a"), F.col("component_b")
    meeting = met.where(~single).select("element", F.when(fewer, a).otherwise(b).alias("component_a"), F.when(fewer, b).otherwise(a).alias("component_b"))
    left, right = (
        members.select("element", F.col("component").alias(f"component_{x}"), F.col("doc_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", *ODD)))
        for x in "ab"
    )
    several = meeting.join(left, ["element", "component_a"]).join(right, ["element", "component_b"]).where(_close(percent, "_a", "_b"))
    pairs = pairs.unionByName(several.select("a", "b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = links.unionByName(_verified(pairs, sets, docs, words, percent))

    groups = connected_components(links).withColumnRenamed("id", "doc_id")
    named = sets.join(groups, "doc_id", "left").select("digest", F.coalesce("component", "doc_id").alias("component"))
    return every.select("doc_id", "n", "digest").join(named, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by three-word shingles."""
    return similar_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
