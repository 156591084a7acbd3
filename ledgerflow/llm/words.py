"""Splitting texts into words for a whole Arrow batch at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of a batch: text ``i`` holds ``codes[starts[i]:starts[i + 1]]``,
    and code ``c`` stands for ``dictionary[c]``."""

    starts: np.ndarray
    codes: np.ndarray
    dictionary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word of the dictionary, the same in every process."""
        words = self.dictionary.to_numpy(zero_copy_only=False).astype(object)
        return pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)


def split_words(texts: pa.Array) -> Words:
    """Lower-case A-Z and split at space, tab, line feed, vertical tab, form
    feed and carriage return.  Null texts have no words."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    encoded = parts.flatten().dictionary_encode()
    codes, offsets = encoded.indices.to_numpy(), parts.offsets.to_numpy()
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        full = codes != empty
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        codes = codes[full]
    return Words(offsets - offsets[0], codes, encoded.dictionary)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two, depending on their order."""
    x = (a * MIX) ^ (b + MIX + (a << np.uint64(6)) + (a >> np.uint64(2)))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def concatenate(pieces: list[bytes], codes: np.ndarray, item: str) -> tuple[np.ndarray, np.ndarray]:
    """The pieces named by ``codes`` one after the other, as an array of type ``item``,
    and the places between them (one more than there are codes)."""
    items = np.frombuffer(b"".join(pieces), item)
    sizes = np.array([len(p) for p in pieces], np.int64) // items.itemsize
    lengths = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return items[np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], lengths) + np.arange(ends[-1])], ends
