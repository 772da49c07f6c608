"""Byte-level BPE: encodes a corpus by replaying every merge in rank order."""

from __future__ import annotations

import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from carrykm.llm.ranks import SPLIT_PATTERN, load_ranks
from carrykm.llm.texts import slices

NONE = np.iinfo(np.int32).max


class MergeReplay:
    """Encodes many distinct words at once.

    ``words`` lie end to end as a linked list of tokens. An inverted index
    keeps, for each merge, the positions of its token pair. The merge of lowest
    rank is applied at all of them, and only the pairs beside a merged one are
    looked up again.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[token[:i]] << 32) | ranks[token[i:]]: rank for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int32)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, or NONE."""
        pair = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NONE)

    def one_by_one(self, word: bytes) -> list[int]:
        """The same for one word: merge the leftmost pair of lowest rank."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NONE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NONE:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each word."""
        if not words:
            return []
        lengths = np.array([len(word) for word in words])
        ends = np.cumsum(lengths)
        token = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        n = len(token)
        after = np.arange(1, n + 1, dtype=np.int32)
        before = np.arange(-1, n - 1, dtype=np.int32)
        last = np.zeros(n + 1, bool)  # nothing follows in the same word
        last[ends - 1] = True
        merge = np.full(n + 1, NONE, np.int32)  # of the pair that starts at a position
        merge[:n - 1] = self.lookup(token[:-1], token[1:])
        merge[last] = NONE
        alive = np.ones(n, bool)
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []
        doubtful: set[int] = set()

        def enter(positions: np.ndarray) -> None:
            found = merge[positions]
            positions, found = positions[found != NONE], found[found != NONE]
            order = np.argsort(found, kind="stable")
            positions, found = positions[order], found[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            starts = [0, *cuts.tolist()]
            for rank, start, end in zip(found[starts].tolist() if len(found) else (), starts, [*starts[1:], len(found)]):
                if not index[rank]:
                    heapq.heappush(queue, rank)
                index[rank].append(positions[start:end])

        enter(np.arange(n, dtype=np.int32))
        while queue:
            rank = heapq.heappop(queue)
            at = np.unique(np.concatenate(index.pop(rank)))
            at = at[merge[at] == rank]
            if not len(at):
                continue
            chained = np.zeros(len(at), bool)  # shares a token with the pair before it, as in aaa
            chained[1:] = after[at[:-1]] == at[1:]
            if chained.any():
                places = np.arange(len(at))
                run_start = np.maximum.accumulate(np.where(chained, 0, places))
                at = at[(places - run_start) % 2 == 0]
            gone = after[at]
            token[at] = rank
            alive[gone] = False
            merge[gone] = NONE
            after[at] = after[gone]
            last[at] = last[gone]
            inner = after[at] < n
            before[after[at][inner]] = at[inner]
            left = before[at]
            left = left[(left >= 0)]
            left = left[~last[left]]
            touched = np.unique(np.concatenate([left, at[~last[at]]]))
            merge[at] = NONE
            if len(touched):
                merge[touched] = self.lookup(token[touched], token[after[touched]])
                early = touched[merge[touched] < rank]
                if len(early):  # such a pair goes before what was merged beside it
                    doubtful.update(np.searchsorted(ends, early, "right").tolist())
                enter(touched)

        ids = token[alive].astype("<u4").tobytes()
        cuts = (4 * np.concatenate([[0], np.cumsum(alive)[ends - 1]])).tolist()
        found = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for number in doubtful:
            found[number] = np.array(self.one_by_one(words[number]), "<u4").tobytes()
        return found


def encode_documents(docs: DataFrame, rank_file: str, most_words: int = 300_000) -> DataFrame:
    """Token ids of whole texts.

    Reads ``doc_id`` and ``text``; other columns are ignored. Each match of the
    split pattern is encoded separately and no special tokens are added. A null
    or empty text has no ids. A task replays the merges over the distinct words
    of about 16 MB of text at a time and remembers up to ``most_words`` of them.

    Columns: doc_id, n_tokens, ids (little-endian unsigned 32-bit).
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, split = MergeReplay(load_ranks(rank_file)), regex.compile(SPLIT_PATTERN).findall
        numbers: dict[str, int] = defaultdict(lambda: len(numbers))
        known: list[bytes] = []  # ids of each numbered word

        def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [array("i", map(numbers.__getitem__, split(text or ""))) for text in batch.column("text").to_pylist()]
            known.extend(replay.encode([word.encode() for word in islice(numbers, len(known), None)]))
            ids = [b"".join(map(known.__getitem__, words)) for words in texts]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], names=schema.names)

        for batch in slices(batches, 16 << 20):
            if len(known) > most_words:
                numbers.clear()
                known.clear()
            yield encoded(batch)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``decoded``, the bytes that the ``ids`` of each row stand for. Null
    ids stay null."""
    schema = T.StructType([field for field in encoded.schema.fields if field.name != "decoded"] + [T.StructField("decoded", T.BinaryType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: word for word, rank in load_ranks(rank_file).items()}.__getitem__
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                part = batch.slice(row, 1000)
                decoded = [None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(name) for name in names[:-1]] + [pa.array(decoded, pa.binary())], names=names)

    return encoded.select(*names[:-1]).mapInArrow(run, schema)
