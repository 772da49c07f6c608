"""Finds windows (fixed numbers of consecutive units) that occur more than once
in a corpus, however its texts are spread over the cluster.

A unit is a byte or a word. Short runs of units, *grams*, are hashed, and a
window's key is the smallest hash in it. Equal windows have equal keys, and
consecutive windows mostly share theirs, so such a *run* of windows travels as
one packed string to the bucket of its key. Runs whose key occurs nowhere else
hold no repeats and stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrykm.llm.texts import flat_text, slices

#: Bytes of text that a task works on at a time.
BLOCK = 2 << 20
#: A span of windows of one text, with a number that equal windows share.
SPAN = np.dtype([("key", "V16"), ("h1", "u8"), ("h2", "u8"), ("copies", "u1"), ("start", "i8"), ("n", "i8")])
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def span_hashes(units: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A polynomial hash of each run of ``length`` numbers, put together from
    those of runs whose lengths are powers of two."""
    count = len(units) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    found, at, size, part, power = np.zeros(count, np.uint64), 0, 1, units, MULTIPLIERS[seed:seed + 1]
    while True:
        if length & size:
            found *= power
            found += part[at:at + count]
            at += size
        if at == length:
            return mixed(found)
        part, after = part[:-size] * power, part[size:]
        part += after
        size, power = 2 * size, power * power


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    rows = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


@dataclass(frozen=True)
class Units:
    """``split`` turns the bytes and offsets of some texts into a number for each
    unit, the first unit of each text and one past the last, and the byte places
    where units start and end. ``window`` and ``gram`` count units. ``repeated``
    gets the packed strings of some runs and their numbers of windows and marks
    the windows that occur twice or more in them."""

    split: Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    window: int
    gram: int
    repeated: Callable[[pa.Array, np.ndarray], np.ndarray]


def window_runs(units: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same key: text number, first window, number of
    windows, key, and whether the key's gram occurs in more than one place."""
    none = np.zeros(0, np.int64)
    if len(units) < window:
        return none, none, none, none, np.zeros(0, bool)
    hashes = span_hashes(units, gram)
    keys = sliding_minimum(hashes, window - gram + 1)
    stops = np.maximum(bounds[1:] - window + 1, bounds[:-1])  # one past each text's last window
    same = keys[1:] == keys[:-1]
    new = np.append(True, ~same)
    new[bounds[:-1][bounds[:-1] < len(keys)]] = True
    first = np.flatnonzero(new)
    owner = np.searchsorted(bounds, first, "right") - 1
    counts = np.minimum(np.append(first[1:], len(keys)), stops[owner]) - first
    moved = np.append(False, same & (hashes[:len(same)] == keys[1:]))  # the gram left the window, and there is another
    twice = np.add.reduceat(moved, first, dtype=np.int64) > 0
    full = counts > 0
    first, owner = first[full], owner[full]
    return owner, first - bounds[owner], counts[full], keys[first].view(np.int64), twice[full]


def window_hashes(split: Callable, packed: pa.Array, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for each window of some packed strings, of each of which the
    first ``counts`` units start a window."""
    data, offsets = flat_text(packed)
    hashes = []
    for seed in (0, 1):
        units, bounds, _, _ = split(data, offsets, seed)
        places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - bounds[:-1], counts)
        hashes.append(span_hashes(units, window, seed)[places])
    return hashes[0], hashes[1]


def repeated_windows(texts: DataFrame, kind: Units, largest_bucket: int = 2_000) -> DataFrame:
    """Where windows start that also start elsewhere in ``texts``.

    ``texts`` has columns ``key`` (unique), ``text`` and ``copies``. Columns of
    the result: key, spans (array of first window and number of windows).

    A key shared by more than ``largest_bucket`` runs, as in a passage that many
    texts quote, has several buckets, among which its runs are dealt by a hash
    of their places. Each bucket finds the windows that it holds twice. One of
    each distinct window goes on with 128 bits of hash, by which as many tasks
    as the key has buckets compare those of all buckets. So a passage's copies
    are gathered nowhere, and windows travel packed, not as rows of their own.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK):
            units, bounds, _, _ = kind.split(*flat_text(batch.column("text")), 0)
            text, start, n, least, twice = window_runs(units, bounds, kind.window, kind.gram)
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(text)), pa.array(start), pa.array(n), pa.array(least), pa.array(1 + twice)], names=["key", "start", "n", "least", "places"])

    found = texts.mapInArrow(runs, "key binary, start long, n long, least long, places long")
    shared = found.groupBy("least").agg(F.sum("places").alias("places")).filter("places > 1").select("least", F.ceil(F.col("places") / largest_bucket).alias("buckets"))
    wanted = found.drop("places").join(shared, "least").groupBy("key").agg(F.collect_list(F.struct("start", "n", "least", "buckets")).alias("runs"))
    whole = texts.join(wanted, "key")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK):
            data, offsets = flat_text(batch.column("text"))
            _, bounds, begins, ends = kind.split(data, offsets, 0)
            text, start, n, least, buckets = run_columns(batch)
            own = key_numbers(batch.column("key"))[text]
            dealt = mixed(own + start.astype(np.uint64) * MULTIPLIERS[0]) % buckets.astype(np.uint64)
            bucket = np.where(buckets > 1, 1 + dealt.astype(np.int64), 0)
            first = bounds[text] + start
            places = zip(begins[first].tolist(), ends[first + n + kind.window - 2].tolist()) if len(first) else ()
            data = data.tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(text)), pa.array(start), pa.array(n), pa.array(least), pa.array(bucket), pa.array(buckets), pa.array([data[a:b] for a, b in places], pa.binary())], names=["key", "start", "n", "least", "bucket", "buckets", "packed"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, "packed"):
            key, packed = (table.column(name).combine_chunks() for name in ("key", "packed"))
            start, n, least, bucket, buckets = (table.column(name).to_numpy() for name in ("start", "n", "least", "bucket", "buckets"))
            seen = kind.repeated(packed, n)
            run = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(run)) - np.repeat(np.cumsum(n) - n - start, n)
            keys = np.frombuffer(flat_text(key)[0].tobytes(), SPAN["key"])

            def spans(windows: np.ndarray, h1: np.ndarray, h2: np.ndarray, copies: np.ndarray | int, lengths: np.ndarray | int) -> np.ndarray:
                found = np.empty(len(windows), SPAN)
                for name, values in zip(SPAN.names, (keys[run[windows]], h1, h2, copies, place[windows], lengths)):
                    found[name] = values
                return found

            hits = np.flatnonzero(seen)
            new = np.ones(len(hits), bool)
            new[1:] = (np.diff(hits) > 1) | (np.diff(run[hits]) > 0)
            first = np.flatnonzero(new)
            owner = key_numbers(key)[run[hits[first]]]
            rows = [(int(owner[0].view(np.int64)), 0, spans(hits[first], owner, place[hits[first]], 2, np.diff(np.append(first, len(hits)))).tobytes())] if len(first) else []
            if (shared := np.flatnonzero(bucket)).size:
                h1, h2 = window_hashes(kind.split, packed.take(pa.array(shared)), n[shared], kind.window)
                windows = np.flatnonzero(bucket[run] > 0)
                own = least[run[windows]]
                part = 1 + (h1 % buckets[run[windows]].astype(np.uint64)).astype(np.int64)
                order = np.lexsort((h2, h1, part, own))
                order = order[np.append(True, (np.diff(h1[order]) != 0) | (np.diff(h2[order]) != 0))]
                windows, h1, h2, own, part = (values[order] for values in (windows, h1, h2, own, part))
                found = spans(windows, h1, h2, 1 + seen[windows], 1)
                edges = [0, *(np.flatnonzero((np.diff(own) != 0) | (np.diff(part) != 0)) + 1).tolist(), len(own)]
                rows += [(int(own[i]), int(part[i]), found[i:j].tobytes()) for i, j in zip(edges, edges[1:])]
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(column, type) for column, type in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], names=["least", "bucket", "spans"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, "spans"):
            found = np.frombuffer(b"".join(table.column("spans").to_pylist()), SPAN)
            found = found[np.lexsort((found["h2"], found["h1"]))]
            first = np.flatnonzero(np.append(True, (np.diff(found["h1"]) != 0) | (np.diff(found["h2"]) != 0)))
            copies = np.add.reduceat(found["copies"], first, dtype=np.int64)
            found = found[np.repeat(copies > 1, np.diff(np.append(first, len(found))))]
            keys = pa.Array.from_buffers(pa.binary(16), len(found), [None, pa.py_buffer(found["key"].tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([keys, pa.array(found["start"].copy()), pa.array(found["n"].copy())], names=["key", "start", "n"])

    def by_bucket(rows: DataFrame) -> DataFrame:
        return rows.repartition("least", "bucket").sortWithinPartitions("least", "bucket")

    packed = whole.mapInArrow(pack, "key binary, start long, n long, least long, bucket long, buckets long, packed binary")
    counted = by_bucket(packed).mapInArrow(count, "least long, bucket long, spans binary")
    repeated = by_bucket(counted).mapInArrow(compare, "key binary, start long, n long")
    return repeated.groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def whole_buckets(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Join sorted batches to tables of about BLOCK bytes in ``column`` that
    part no bucket."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in slices(batches, BLOCK // 2, column):
        waiting.append(batch)
        size += batch.column(column).nbytes
        if size >= BLOCK:
            table = pa.Table.from_batches(waiting).combine_chunks()
            least, bucket = table.column("least").to_numpy(), table.column("bucket").to_numpy()
            end = int(np.argmax((least == least[-1]) & (bucket == bucket[-1])))  # the last bucket may go on
            if end:
                yield table.slice(0, end)
            waiting, size = table.slice(end).to_batches(), table.slice(end).nbytes
    if waiting:
        yield pa.Table.from_batches(waiting)


def key_numbers(keys: pa.Array) -> np.ndarray:
    """The first 64 bits of each text's key."""
    return flat_text(keys)[0].reshape(-1, 16)[:, :8].copy().view(np.uint64).ravel()


def run_columns(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Text number, start, n, least and buckets of all runs in a batch."""
    runs = batch.column("runs")
    values = runs.flatten()
    text = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
    return text, *(values.field(name).to_numpy(zero_copy_only=False) for name in ("start", "n", "least", "buckets"))


def text_key() -> F.Column:
    """128 bits that stand for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def cut_repeats(docs: DataFrame, kind: Units, joined: Callable[[bytes, list[tuple[int, int]], np.ndarray, np.ndarray], bytes], largest_bucket: int = 2_000, whole_rows: bool = False) -> DataFrame:
    """Each distinct text without the units covered by repeated windows.

    A text that several rows have is repeated as a whole, so all of it goes if
    it holds a window. Columns: key, n_units, n_removed, n_spans, kept (binary).
    With ``whole_rows`` there is a row for each of ``docs``, and a struct ``row`` of
    its columns but ``text``: they come to the texts, so what is left of the texts
    need not be moved to them.
    """
    texts = docs.select(text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text")).groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    found = texts.join(repeated_windows(texts, kind, largest_bucket), "key", "left")
    own = ["key"]
    if whole_rows:
        others = F.struct(*(name for name in docs.columns if name != "text"))
        found = found.join(docs.select(text_key().alias("key"), others.alias("row")), "key")
        own.append("row")
    schema = T.StructType([*found.select(*own).schema, *(T.StructField(name, T.LongType()) for name in ("n_units", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK):
            data, offsets = flat_text(batch.column("text"))
            _, bounds, begins, ends = kind.split(data, offsets, 0)
            data = data.tobytes()
            rows = []
            for number, (copies, found) in enumerate(zip(batch.column("copies").to_pylist(), batch.column("spans").to_pylist())):
                first, last = int(bounds[number]), int(bounds[number + 1])
                size = last - first
                if copies > 1 and size >= kind.window:
                    found = [{"start": 0, "n": size - kind.window + 1}]
                removed: list[list[int]] = []
                for start, n in sorted((span["start"], span["n"]) for span in found or ()):
                    end = start + n + kind.window - 1
                    if removed and start <= removed[-1][1]:
                        removed[-1][1] = max(end, removed[-1][1])
                    else:
                        removed.append([start, end])
                edges = [0, *(edge for span in removed for edge in span), size]
                kept = [(first + a, first + b) for a, b in zip(edges[::2], edges[1::2]) if b > a]
                rows.append((size, sum(b - a for a, b in removed), len(removed), joined(data, kept, begins, ends)))
            columns = zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in own), *(pa.array(column, type) for column, type in columns)], names=schema.names)

    return found.mapInArrow(cut, schema)
