"""Sanitising personal data.

Patterns find protected entities: e-mail and IP addresses, payment cards and
phone numbers.  Words written next to them are then weighed over the whole
corpus: a word that mostly occurs beside an entity discloses it, so it is
generalised wherever it stands.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_table, with_fields
from ledgerflow.llm.words import split_words

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^ \t-\r]+")


def _emails(text: str) -> Iterator[Span]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def entity_spans(text: str) -> list[Span]:
    """Entities as (kind, start, end) in code points, by start, then kind."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start():
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def neighbours(text: str, spans: list[Span], reach: int = 3) -> Iterator[list[tuple[int, str]]]:
    """For each entity, the lower-cased words at most ``reach`` away with the place where
    each begins; -1 for a piece of a word, such as one that touches the entity."""
    for _, start, end in spans:
        low, high = max(0, start - 200), end + 200
        before = list(WORD.finditer(text, low, start))[-reach:]
        after = itertools.islice(WORD.finditer(text, end, high), reach)
        yield [(_whole(text, m), _plain(m[0])) for m in (*before, *after)]


def _whole(text: str, word: re.Match) -> int:
    start, end = word.span()
    cut = (start > 0 and WORD.match(text, start - 1)) or WORD.match(text, end)
    return -1 if cut else start


def _plain(word: str) -> str:
    return word.strip(".,;:!?()\"'").lower()


def disclosing_terms(
    docs: DataFrame, text: str = "text", min_contexts: int = 8, min_share: float = 1e-5, min_disclosure: float = 0.5
) -> dict[str, float]:
    """Words that disclose an entity beside them, with the bits of information they give.

    Only words of letters are weighed: those with ``min_contexts`` different surroundings
    of entities, so that copies of a text do not suffice, and ``min_share`` of all (which
    bounds the number of words).  A word discloses if ``min_disclosure`` of its
    occurrences in the corpus are beside an entity; copies count on both sides.
    """

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            beside: Counter = Counter()
            for value in filter(None, batch.text):
                met = {-1}  # an occurrence between two entities counts once
                for words in neighbours(value, entity_spans(value)):
                    around = " ".join(word for _, word in words)
                    for start, word in words:
                        beside[word, around] += start not in met
                        met.add(start)
            if beside:
                yield pd.DataFrame([(*key, n) for key, n in beside.items()], columns=["word", "around", "n"])

    surroundings = docs.select(F.col(text).alias("text")).mapInPandas(contexts, "word string, around string, n long")
    surroundings = surroundings.where(r"word rlike '^\\p{L}{2,}$'").groupBy("word", F.xxhash64("around")).agg(F.sum("n").alias("n"))
    near = surroundings.groupBy("word").agg(F.count("*").alias("count"), F.sum("n").alias("n")).where(F.col("count") >= min_contexts).toArrow()
    counts = dict(zip(near["word"].to_pylist(), near["count"].to_pylist()))
    beside = dict(zip(near["word"].to_pylist(), near["n"].to_pylist()))
    floor = min_share * sum(counts.values())
    counts = {word: n for word, n in counts.items() if n >= floor}
    if not counts:
        return {}

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(0))
            found: Counter = Counter(total=len(words.codes))
            for word, n in zip(words.dictionary.to_pylist(), np.bincount(words.codes, minlength=len(words.dictionary))):
                if (plain := _plain(word)) in counts:
                    found[plain] += int(n)
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": pa.array(found.values(), pa.int64())})

    totals = {r.word: r.n for r in docs.select(text).mapInArrow(occurrences, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    prior = sum(beside[word] for word in counts) / max(totals.get("total", 1), 1)
    return {
        word: math.log2(beside[word] / totals[word] / prior)
        for word in counts if totals.get(word) and beside[word] >= max(1, min_disclosure * totals[word])
    }


def find_spans(text: str | None, terms: dict[str, float]) -> tuple[list[Span], list[Span]]:
    """Entity spans, and spans of disclosing terms outside them."""
    if not text:
        return [], []
    base = entity_spans(text)
    if not terms:
        return base, []
    taken = sorted((s, e) for _, s, e in base)
    found, k = [], 0
    for m in WORD.finditer(text):
        if (plain := _plain(m[0])) in terms:
            start = m.start() + len(m[0]) - len(m[0].lstrip(".,;:!?()\"'"))
            end = start + len(plain)
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            if k == len(taken) or taken[k][0] >= end:
                found.append((TERM, start, end))
    return base, found


def redact(text: str, spans: list[Span]) -> str:
    """Each span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def sanitize(docs: DataFrame, terms: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``text`` redacted, and columns n_email, n_ip, n_card, n_phone,
    n_term, base_sha256 (digest of the entity spans) and spans (all, as
    kind:start:end of the text before redaction).  Columns of these names are
    replaced.  A null text has no spans and stays null."""
    added = ["n_email", "n_ip", "n_card", "n_phone", "n_term", "base_sha256", "spans"]
    docs = docs.drop(*added)
    at = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, columns = [], {name: [] for name in added}
            for value in batch.column(at).to_pylist():
                base, more = find_spans(value, terms)
                counts = Counter(kind for kind, _, _ in base + more)
                for kind in (*KINDS, TERM):
                    columns[f"n_{kind}"].append(counts[kind])
                columns["base_sha256"].append(hashlib.sha256(_joined(base).encode()).hexdigest())
                columns["spans"].append(_joined(sorted(base + more, key=lambda s: (s[1], (*KINDS, TERM).index(s[0])))))
                texts.append(redact(value, base + more) if value and (base or more) else value)
            arrays = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            arrays += [pa.array(columns[n], pa.int64() if n.startswith("n_") else pa.string()) for n in added]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, *added])

    types = "n_email long, n_ip long, n_card long, n_phone long, n_term long, base_sha256 string, spans string"
    return docs.mapInArrow(clean, with_fields(docs.schema, types))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sanitize(docs, disclosing_terms(docs)).drop("text")
