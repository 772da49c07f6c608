"""Removes word sequences that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carrykm.llm.repeats import MULTIPLIERS, Units, cut_repeats, mixed, window_hashes

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def split_words(data: np.ndarray, offsets: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space, each as a hash of its bytes."""
    letter = ~SPACE[data]
    begin, end = letter.copy(), letter.copy()
    begin[1:] &= ~letter[:-1]
    end[:-1] &= ~letter[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a text's first byte doesn't go on from the last text
    begin[edges] = letter[edges]
    end[edges - 1] = letter[edges - 1]
    begins, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    bounds = np.searchsorted(begins, offsets)
    if not len(begins):
        return np.zeros(0, np.uint64), bounds, begins, ends
    lengths = ends - begins
    powers = np.cumprod(np.full(int(lengths.max()), MULTIPLIERS[seed]))
    place = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data)))) if begins[0] == 0 else np.arange(len(data)) - np.repeat(np.append(0, begins), np.diff(np.concatenate([[0], begins, [len(data)]])))
    values = mixed(data.astype(np.uint64) + np.uint64(1 + 256 * seed))
    values *= powers[np.minimum(place, len(powers) - 1)]
    values[~letter] = 0
    return mixed(np.add.reduceat(values, begins) + lengths.astype(np.uint64)), bounds, begins, ends


def repeated_in_bucket(packed: pa.Array, counts: np.ndarray, window: int) -> np.ndarray:
    """Sort the windows of some packed strings by 128-bit hashes and mark those
    that are equal to a neighbour."""
    first, second = window_hashes(split_words, packed, counts, window)
    order = np.argsort(first)
    same = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
    seen = np.zeros(len(first), bool)
    seen[order[1:][same]] = True
    seen[order[:-1][same]] = True
    return seen


def join_words(data: bytes, kept: list[tuple[int, int]], begins: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(b" ".join(data[begins[a]:ends[b - 1]].split()) for a, b in kept)


def remove_repeated_words(docs: DataFrame, window: int = 35, largest_bucket: int = 2_000) -> DataFrame:
    """Each distinct text without the words covered by a run of ``window`` words
    that also starts anywhere else, in the same text or another.

    Runs of windows that share their smallest hash of eight words travel as one
    packed string to that hash's bucket, where sorting counts the windows. Reads
    ``text``; other columns are ignored, and a null text is empty. Columns: key
    (see ``text_key``), n_units (words), n_removed, n_spans, kept (the words
    left, joined by single spaces).
    """
    units = Units(split_words, window, min(8, window), lambda packed, counts: repeated_in_bucket(packed, counts, window))
    return cut_repeats(docs, units, join_words, largest_bucket)
