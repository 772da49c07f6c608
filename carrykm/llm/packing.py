"""Packs tokenized documents into training windows of several context sizes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from carrykm.llm.ranks import Encoder
from carrykm.llm.texts import slices

#: A part of a document: (document, first token, number of tokens).
Piece = tuple[int, int, int]


def fill_windows(pieces: Iterable[Piece], tiers: tuple[int, ...]) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Fill windows from the longest piece to the shortest.

    A piece opens a window of the smallest tier that holds it. The gap goes to
    the longest pieces that fit; when none fits, the shortest is cut. So every
    window is full but the last one, whose pieces are returned apart.
    """
    shelves: dict[int, list[Piece]] = defaultdict(list)
    have = 0  # bit n is set while there are pieces of n tokens
    for piece in pieces:
        shelves[piece[2]].append(piece)
        have |= 1 << piece[2]
    windows = []
    while have:
        size, window, gap = 0, [], 0
        while have and (gap or not window):
            fits = have & ((2 << gap) - 1) if window else have
            length = (fits or have & -have).bit_length() - 1
            document, start, _ = shelves[length].pop()
            if not shelves[length]:
                have ^= 1 << length
            if not window:
                size = min(tier for tier in tiers if tier >= length)
                gap = size
            elif length > gap:
                shelves[length - gap].append((document, start + gap, length - gap))
                have |= 1 << (length - gap)
                length = gap
            window.append((document, start, length))
            gap -= length
        if gap:
            return windows, window
        windows.append((size, window))
    return windows, []


def balanced_steps(windows: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """A step number for each window. A step holds windows of one size and at
    most ``step_tokens`` tokens. Windows are dealt to and fro from the costliest
    down (attention cost: the sum of squared piece lengths), so steps of one
    size cost about the same."""
    by_size: dict[int, list[int]] = defaultdict(list)
    for number, (size, _) in enumerate(windows):
        by_size[size].append(number)
    steps, first = [0] * len(windows), 0
    for size, numbers in sorted(by_size.items()):
        numbers.sort(key=lambda number: -sum(length * length for _, _, length in windows[number][1]))
        count = -(-len(numbers) * size // step_tokens)
        for rank, number in enumerate(numbers):
            turn = rank % (2 * count)
            steps[number] = first + min(turn, 2 * count - 1 - turn)
        first += count
    return steps


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    tiers: tuple[int, ...] = (1024, 512, 256, 128),
    end_id: int = 0,
    step_tokens: int = 1 << 16,
    round_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize whole documents and pack them into windows, one row per piece.

    Reads ``doc_id`` and ``text``; other columns are ignored. Each document is
    its ids followed by ``end_id``, so a null or empty text is that one id.
    Tokens beyond the last full window of the largest tier are packed with
    those of other documents, ``round_tokens`` at a time and within a task, so
    nothing is shuffled and memory doesn't follow the input. Only the last
    window of a task can be short of its size; unless its length is a power of
    two, it is padded to the largest tier. Repeated rows are packed once each.

    Columns: doc_id, start, length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id, offset, window_tokens (with padding), step_id.
    """
    largest = max(tiers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(rank_file)
        base = TaskContext.get().partitionId() << 33
        sequences, steps, held, rest, tokens = base, base, [], [], 0
        end, id_type = end_id.to_bytes(4, "little"), None

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal sequences, steps, held, rest, tokens
            windows = [(largest, [(number, start, largest)]) for number, (_, ids, done) in enumerate(held) for start in range(done, len(ids) // 4 - largest + 1, largest)]
            tails = [(number, n - (n - done) % largest, (n - done) % largest) for number, (_, ids, done) in enumerate(held) if (n := len(ids) // 4) > done and (n - done) % largest]
            more, rest = fill_windows(tails + rest, tiers)
            windows += more
            if last and rest:
                total = sum(length for _, _, length in rest)
                windows.append((total if total & (total - 1) == 0 else largest, rest))
                rest = []
            rows = []
            turns = balanced_steps(windows, step_tokens)
            for number, ((size, window), turn) in enumerate(zip(windows, turns)):
                offset = 0
                for document, start, length in window:
                    doc_id, ids, _ = held[document]
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, sequences + number, offset, size, steps + turn))
                    offset += length
            sequences += len(windows)
            steps += max(turns, default=-1) + 1
            kept = {document: number for number, document in enumerate(dict.fromkeys(document for document, _, _ in rest))}
            held = [(held[document][0], held[document][1], len(held[document][1]) // 4) for document in kept]
            rest = [(kept[document], start, length) for document, start, length in rest]
            tokens = 0
            columns = list(zip(*rows)) or [()] * 9
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names)

        for batch in slices(batches):
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                held.append((doc_id, ids, 0))
                tokens += len(ids) // 4
                if tokens >= round_tokens:
                    yield flush(last=False)
        if held:
            yield flush(last=True)

    long = T.LongType()
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("start", long), T.StructField("length", long), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", long), T.StructField("sequence_id", long), T.StructField("offset", long),
        T.StructField("window_tokens", long), T.StructField("step_id", long),
    ])
    names = schema.names
    return docs.select("doc_id", "text").mapInArrow(run, schema)
