"""Removes byte strings that occur more than once in a corpus, by prefix-free
parsing.

A rolling hash of a few bytes triggers the start of a new phrase, so equal
stretches of text are cut alike. Repetitive text has few distinct phrases. The
suffix array of these (the dictionary) and that of the sequence of phrases (the
parse) together give the order of all suffixes of the text, in which equal
strings are neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carrykm.llm.repeats import Units, cut_repeats, span_hashes
from carrykm.llm.texts import flat_text
from carrykm.llm.word_repeats import split_words

#: Bytes that trigger a phrase, and one in how many places they do.
TRIGGER, SPARSITY = 16, 64


def split_bytes(data: np.ndarray, offsets: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    places = np.arange(len(data) + 1)
    return data.astype(np.uint64) + np.uint64(1 + 256 * seed), offsets, places[:-1], places[1:]


def first_bytes(data: np.ndarray, ends: np.ndarray, count: int = 7) -> np.ndarray:
    """The ``count`` bytes from each place on as one number; 0 after an end."""
    places, found = np.arange(len(data)), np.zeros(len(data), np.int64)
    symbols = np.append(data.astype(np.int64) + 1, np.zeros(count, np.int64))
    for k in range(count):
        found = (found << 9) | np.where(places + k < ends, symbols[k:k + len(data)], 0)
    return found


def suffix_ranks(symbols: np.ndarray, ends: np.ndarray, depth: int, size: int = 1) -> np.ndarray:
    """Ranks of the suffixes of many strings that lie end to end, by their first
    ``depth`` places at least. ``ends`` gives for each place where its string
    ends; an end sorts before any symbol. A symbol stands for ``size`` places.
    Each round compares twice the length, among suffixes that are still equal."""
    order = np.argsort(symbols)
    ranks = np.empty_like(order)
    ranks[order], alone = group_starts(np.diff(symbols[order]) != 0)
    tied = order[~alone]
    while size < depth and len(tied):
        further = tied + size
        after = np.where(further < ends[tied], ranks[np.minimum(further, len(ranks) - 1)] + 1, 0)
        sort = np.argsort(ranks[tied] * (len(ranks) + 1) + after)
        tied, after = tied[sort], after[sort]
        own = ranks[tied]
        start, _ = group_starts(np.diff(own) != 0)
        finer, alone = group_starts((np.diff(own) != 0) | (np.diff(after) != 0))
        if np.array_equal(start, finer):
            break
        ranks[tied] = own + finer - start
        tied = tied[~alone]
        size *= 2
    return ranks


def group_starts(changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted values that change where told: the place of the first equal
    one, and whether there is no other."""
    new = np.concatenate([[True], changes, [True]])
    return np.maximum.accumulate(np.where(new[:-1], np.arange(len(new) - 1), 0)), new[:-1] & new[1:]


def common_lengths(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes the strings at ``a`` and ``b`` share, up to ``most``."""
    found = np.zeros(len(a), np.int64)
    width = int(most.max(initial=0)) + 1
    padded = np.append(data, np.zeros(width, np.uint8))
    views = np.lib.stride_tricks.sliding_window_view(padded, width)
    for start in range(0, len(a), 1 << 14):
        part = slice(start, start + (1 << 14))
        differ = views[a[part]] != views[b[part]]
        differ[np.arange(len(differ)), most[part]] = True
        found[part] = differ.argmax(axis=1)
    return found


def string_hashes(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Two hashes of 64 bits for the string of ``length`` bytes at each place."""
    weights = np.random.default_rng(length).integers(0, 1 << 64, (length, 2), np.uint64) | np.uint64(1)
    views = np.lib.stride_tricks.sliding_window_view(data, length)
    blocks = (places[start:start + (1 << 14)] for start in range(0, len(places), 1 << 14))
    return np.concatenate([views[block].astype(np.uint64) @ weights for block in blocks])


class RangeMinimum:
    """Smallest value between two places, from minima over powers of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while len(values) > (size := 1 << (len(self.levels) - 1)):
            values = np.minimum(values[:-size], values[size:])
            self.levels.append(values)

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Over ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level).tolist():
            own = level == k
            found[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] - (1 << k) + 1])
        return found


def repeated_strings(data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, window: int, size: int = 1) -> np.ndarray:
    """Mark the windows of ``window`` bytes that occur twice or more in some
    strings that lie end to end. Each string's first ``counts`` units of ``size``
    bytes start one."""
    piece = np.repeat(np.arange(len(counts)), counts)
    places = offsets[piece] + size * (np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts))
    seen = np.zeros(len(places), bool)

    starts = np.zeros(len(data) + 1, bool)
    hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), TRIGGER)
    starts[:len(hashes)] = hashes % np.uint64(SPARSITY) == 0
    starts[offsets] = True
    first = np.flatnonzero(starts)  # of each phrase, and the end of the data
    phrase = np.cumsum(starts[:-1]) - 1
    piece_end = offsets[np.searchsorted(offsets, first[:-1], "right")]
    length = first[1:][phrase[places]] - places  # from a window's start to the next phrase
    inside = length + TRIGGER <= window  # the window shows where its first phrase ends

    # Dictionary: distinct phrases, each with the trigger after it.
    text = data.tobytes()
    parse = [text[a:b] for a, b in zip(first[:-1].tolist(), np.minimum(first[1:] + TRIGGER, piece_end).tolist())]
    words = sorted(set(parse))
    number = {word: rank for rank, word in enumerate(words)}
    parse = np.array([number[word] for word in parse], np.int64)
    sizes = np.array([len(word) for word in words])
    word_ends = np.cumsum(sizes)
    ends = np.repeat(word_ends, sizes)
    tails = suffix_ranks(first_bytes(np.frombuffer(b"".join(words), np.uint8), ends), ends, window, 7)

    # Parse: the order of the text from each phrase on, and what neighbours share.
    last_phrase = np.searchsorted(first, piece_end)
    order = np.argsort(suffix_ranks(parse, last_phrase, window), kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    room = np.minimum(piece_end - first[:-1], window)[order]
    shared = RangeMinimum(common_lengths(data, first[:-1][order[:-1]], first[:-1][order[1:]], np.minimum(room[:-1], room[1:])))

    # Corpus order: by the rest of the first phrase, then by the text after it.
    at = np.flatnonzero(inside)
    if len(at):
        own = phrase[places[at]]
        tail = tails[(word_ends - sizes)[parse[own]] + places[at] - first[own]]
        after = rank[own + 1]
        sort = np.argsort(tail * (len(rank) + 1) + after)
        at, tail, after = at[sort], tail[sort], after[sort]
        beside = np.flatnonzero(tail[1:] == tail[:-1])
        same = beside[shared.between(after[beside], after[beside + 1] - 1) >= window - length[at[beside]]]
        seen[at[same]] = True
        seen[at[same + 1]] = True

    # Windows in which no phrase ends for certain: text without triggers.
    at = np.flatnonzero(~inside)
    if len(at):
        one, two = string_hashes(data, places[at], window).T
        sort = np.argsort(one)
        same = np.flatnonzero((one[sort][1:] == one[sort][:-1]) & (two[sort][1:] == two[sort][:-1]))
        seen[at[sort[same]]] = True
        seen[at[sort[same + 1]]] = True
    return seen


def repeated_word_windows(packed: pa.Array, counts: np.ndarray, window: int) -> np.ndarray:
    """The same for windows of words, each of which stands for four bytes."""
    words, bounds, _, _ = split_words(*flat_text(packed), 0)
    numbers = np.unique(words, return_inverse=True)[1].astype(">u4")
    return repeated_strings(np.frombuffer(numbers.tobytes(), np.uint8), 4 * bounds, counts, 4 * window, 4)


def split_passages(data: np.ndarray, offsets: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words; white space around a text belongs to its first and last one."""
    words, bounds, begins, ends = split_words(data, offsets, seed)
    full = np.flatnonzero(np.diff(bounds))
    begins[bounds[full]], ends[bounds[full + 1] - 1] = offsets[full], offsets[full + 1]
    return words, bounds, begins, ends


def join_passages(data: bytes, kept: list[tuple[int, int]], begins: np.ndarray, ends: np.ndarray) -> bytes:
    """The stretches of words that stay, with the white space in and after them."""
    return b"".join(data[begins[a]:begins[b]] for a, b in kept[:-1]) + b"".join(data[begins[a]:ends[b - 1]] for a, b in kept[-1:])


def join_bytes(data: bytes, kept: list[tuple[int, int]], begins: np.ndarray, ends: np.ndarray) -> bytes:
    return b"".join(data[a:b] for a, b in kept)


def remove_repeated_bytes(docs: DataFrame, window: int = 400, largest_bucket: int = 2_000) -> DataFrame:
    """Each distinct text without the bytes covered by a string of ``window``
    bytes that also starts anywhere else, in the same text or another.

    Stretches that share their smallest hash of 32 bytes come together in
    buckets, whose texts are put in suffix order by prefix-free parsing. Reads
    ``text``; other columns are ignored, and a null text is empty. Columns: key
    (see ``text_key``), n_units (UTF-8 bytes), n_removed, n_spans, kept (the
    bytes left, which may end or start within a character).
    """
    units = Units(split_bytes, window, min(32, window), lambda packed, counts: repeated_strings(*flat_text(packed), counts, window))
    return cut_repeats(docs, units, join_bytes, largest_bucket)


def remove_repeated_passages(docs: DataFrame, window: int = 35, largest_bucket: int = 2_000, whole_rows: bool = False) -> DataFrame:
    """Each distinct text without the passages of ``window`` words or more that
    also stand elsewhere, in the same text or another, whatever white space is
    between their words. Found in suffix order like repeated bytes.

    Reads ``text``; other columns are ignored, and a null text is empty. Columns:
    key (see ``text_key``), n_units (words), n_removed, n_spans, kept (what is
    left, with all its white space and line breaks; nothing if there is no word).
    With ``whole_rows`` each row of ``docs`` is returned, see ``cut_repeats``.
    """
    units = Units(split_passages, window, min(8, window), lambda packed, counts: repeated_word_windows(packed, counts, window))
    return cut_repeats(docs, units, join_passages, largest_bucket, whole_rows)
