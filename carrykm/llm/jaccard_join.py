"""Joins texts whose sets of word runs overlap almost wholly (Jaccard similarity).

Sets meet in *tiles*. A tile belongs to a band of set sizes and a share of the
hash space, and holds the sets that are equal in that share. There are more
shares than two similar sets can have differences, so these meet in some tile. In
a tile, short bitmaps of hashed members bound from above how much two sets can
overlap, and only pairs that could be similar enough are compared in full.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrykm.llm.components import connected_components
from carrykm.llm.repeats import MULTIPLIERS, mixed, span_hashes
from carrykm.llm.texts import flat_text, slices
from carrykm.llm.word_repeats import split_words
from carrykm.session import materialize

#: 64-bit words at most that a bitmap has in the rows of tiles, of which a long text has many.
SHORT = 8
#: Shares beyond the number of possible differences, as some hold no member: so many, and one in so many.
SPARE_SHARES = (4, 16)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``length`` words, or of all
    its words if there are fewer. Words stand between ASCII white space; A to Z
    count as a to z."""
    data, offsets = flat_text(texts)
    words, bounds, _, _ = split_words(np.where((data >= 65) & (data <= 90), data | 32, data), offsets, 0)
    runs = span_hashes(words, length)
    return [np.unique(runs[start:end - length + 1]) if end - start >= length else span_hashes(words[start:end], int(end - start)) if end > start else runs[:0] for start, end in pairwise(bounds.tolist())]


class Tiles:
    """Bands of set sizes, and the tiles of a set, for a similarity in percent."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.edges = [1]
        while self.edges[-1] < 1 << 40:
            # Wide enough that similar sets are in the same band or in neighbouring ones.
            self.edges.append(max(self.edges[-1] * 100 // percent + 1, self.edges[-1] * 7 // 5))

    def differences(self, sizes: int | np.ndarray) -> int | np.ndarray:
        """The most members that only one of two similar sets has, by the sum of their sizes."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def keys(self, found: np.ndarray) -> np.ndarray:
        """Hashes of the tiles that a set is in: those of its own band and, if a
        set of the next band can be similar, those of that one."""
        own = bisect_right(self.edges, len(found))
        keys = []
        for band in (own, own + 1):
            if band > own and 100 * len(found) < self.percent * self.edges[own]:
                break
            most = self.differences(2 * (self.edges[band] - 1))
            shares = most + 1 + SPARE_SHARES[0] + most // SPARE_SHARES[1]
            share = (found % np.uint64(shares)).astype(np.int64)
            sums = np.zeros(shares, np.uint64)
            np.add.at(sums, share, mixed(found))
            filled = np.flatnonzero(np.bincount(share, minlength=shares))
            keys.append(mixed(sums[filled] + (filled + (band << 40)).astype(np.uint64) * MULTIPLIERS[0]))
            if len(filled) <= most:  # a similar set may differ in each share that has members
                least = -(-self.percent * len(found) // 100)
                keys.append(mixed(found[:len(found) - least + 1] + MULTIPLIERS[1]))
        return np.unique(np.concatenate(keys))


def bitmap(found: np.ndarray) -> np.ndarray:
    """A bit for each hash value, set if an odd number of members has it. So two
    bitmaps differ in at most as many bits as their sets in members. There are 2
    to 4 times as many bits as members, and a power of two."""
    size = max(64, 1 << (2 * len(found) - 1).bit_length())
    bits = np.bincount((found >> np.uint64(20)).astype(np.int64) & (size - 1), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)


def shortened(bits: np.ndarray, words: int) -> np.ndarray:
    """The same set's bitmap with at most so many 64-bit words."""
    return np.bitwise_xor.reduce(bits.reshape(-1, min(words, len(bits))))


def folded(bits: Column, other: Column) -> Column:
    """A bitmap as short as one of half its length, if the other is."""
    half = (F.size(bits) / 2).cast("int")
    halves = F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(bits) > F.size(other), halves).otherwise(bits)


def describe_sets(docs: DataFrame, tiles: Tiles, length: int) -> DataFrame:
    """Columns: doc_id, row (stands for doc_id and text), n_shingles, set (a hash of all
    members), keys, bits and short (a shorter bitmap), all null without members."""
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("row", T.LongType()), T.StructField("n_shingles", T.LongType()),
        T.StructField("set", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("bits", T.ArrayType(T.LongType())),
        T.StructField("short", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            sets = shingle_sets(batch.column("text"), length)
            whole = [int(mixed(mixed(found).sum(keepdims=True) + np.uint64(len(found)))[0].view(np.int64)) if len(found) else None for found in sets]
            keys = [tiles.keys(found).view(np.int64) if len(found) else None for found in sets]
            bits = [bitmap(found) if len(found) else None for found in sets]
            short = [shortened(row, SHORT) if row is not None else None for row in bits]
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array([len(found) for found in sets], pa.int64()), pa.array(whole, pa.int64()), *(pa.array(column, longs) for column in (keys, bits, short))], names=schema.names)

    return docs.select("doc_id", row_number().alias("row"), "text").mapInArrow(run, schema)


def row_number() -> Column:
    return F.xxhash64("doc_id", "text")


def allowed_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of some pairs of sets whose sizes and bitmaps allow them to be similar."""
    ends = [sets.select(F.col("set").alias(name), F.struct("n_shingles", "bits").alias(f"{name}_set")) for name in "ab"]
    a_size, b_size, a_bits, b_bits = (F.col(f"{name}_set.{part}") for part in ("n_shingles", "bits") for name in "ab")
    apart = F.aggregate(F.zip_with(folded(a_bits, b_bits), folded(b_bits, a_bits), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    near = (100 * F.least(a_size, b_size) >= percent * F.greatest(a_size, b_size)) & (apart * (100 + percent) <= (100 - percent) * (a_size + b_size))
    return pairs.join(ends[0], "a").join(ends[1], "b").filter(near).select("a", "b")


def similar_pairs(docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int, length: int) -> DataFrame:
    """Those of some pairs of sets whose intersection is large enough, counted
    over their sorted members. Columns: a, b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4 << 20, "text"):
            for batch in slices([part], 4 << 20, "other"):
                kept = []
                for one, two in zip(shingle_sets(batch.column("text"), length), shingle_sets(batch.column("other"), length)):
                    both = len(np.intersect1d(one, two, assume_unique=True))
                    kept.append(100 * both >= percent * (len(one) + len(two) - both))
                yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    rows = sets.join(ends, "set", "left_semi").select("set", "row")
    texts = docs.select(row_number().alias("row"), "text").join(rows, "row").dropDuplicates(["set"]).select("set", "text")
    whole = pairs.join(texts.toDF("a", "text"), "a").join(texts.toDF("b", "other"), "b")
    return whole.select("a", "b", "text", "other").mapInArrow(run, "a long, b long")


def possible_pairs(members: DataFrame, tiles: Tiles, tries: int) -> DataFrame:
    """Pairs within tiles that their bitmaps allow to be similar and that are in
    different groups: for each set and other group, the ``tries`` nearest.

    ``members``: tile, set, n_shingles, short, root. Columns: a, b, more (whether
    there were more than ``tries``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            own, size, root = (table.column(name).to_numpy() for name in ("set", "n_shingles", "root"))
            bits = [np.array(row) for row in table.column("short").to_pylist()]
            least = min(map(len, bits))
            bits = np.array([shortened(row, least) for row in bits]).view(np.uint64)
            for start in range(0, len(own), 256):
                part = slice(start, start + 256)
                apart = np.bitwise_count(bits[part, None] ^ bits[None]).sum(axis=2, dtype=np.int64)
                one, two = np.nonzero((apart <= tiles.differences(size[part, None] + size[None])) & (root[part, None] != root[None]))
                near = apart[one, two]
                one += start
                order = np.lexsort((near, root[two], one))
                one, two = one[order], two[order]
                first = np.flatnonzero(np.append(True, (np.diff(one) != 0) | (np.diff(root[two]) != 0))) if len(one) else one
                rank = np.arange(len(one)) - np.repeat(first, np.diff(np.append(first, len(one))))
                kept = rank < tries
                yield pa.RecordBatch.from_arrays([pa.array(own[one[kept]]), pa.array(own[two[kept]]), pa.array(np.full(kept.sum(), not kept.all()))], names=["a", "b", "more"])

    found = members.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "a long, b long, more boolean")
    return found.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("more").alias("more"))


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table for each tile of sorted batches."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch.column("tile").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(tile)) + 1).tolist(), len(tile)]
        for start, end in pairwise(edges):
            if waiting and waiting[-1].column("tile")[0].as_py() != tile[start]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def split_tiles(members: DataFrame, largest: int) -> DataFrame:
    """Give tiles with more than ``largest`` sets several tasks, so that any two
    of their sets meet in one: sets are dealt to parts, and parts meet in pairs."""
    parts = members.groupBy("key").agg(F.ceil(F.count("*") / largest).alias("parts"))
    part = F.pmod(F.xxhash64("set"), F.col("parts"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)))
    return members.join(parts, "key").withColumn("tile", F.explode(meetings)).drop("key", "parts")


def link_similar_sets(docs: DataFrame, described: DataFrame, tiles: Tiles, length: int, largest_tile: int) -> DataFrame:
    """The group of each set that is similar to another one. Columns: set, root.

    First each set is compared with the smallest one of each of its tiles, which
    puts most near copies into groups. Then only tiles whose other sets are in
    several groups are searched for further links, and only between groups, so copies are never
    paired with each other. Where bitmaps allow many pairs between a set and a
    group, the nearest are tried first, then eight times as many, and so on.
    """
    full = described.filter("n_shingles > 0")
    sets = materialize(full.groupBy("set").agg(F.min("row").alias("row"), *(F.first(name).alias(name) for name in ("n_shingles", "bits", "short"))), "sets", spread=False)
    listed = full.select(F.explode("keys").alias("key"), "set")
    shared = listed.groupBy("key").agg(F.min("set").alias("least"), F.max("set").alias("most")).filter("least < most").drop("most")
    members = materialize(listed.join(shared, "key").groupBy("key", "set").agg(F.first("least").alias("least")), "tiles", spread=False)

    def similar(pairs: DataFrame) -> DataFrame:
        allowed = materialize(allowed_pairs(pairs, sets, tiles.percent), "pairs", spread=False)
        return materialize(similar_pairs(docs, sets, allowed, tiles.percent, length), "links", spread=False)

    others = members.filter("least < set")
    links = similar(others.select(F.col("least").alias("a"), F.col("set").alias("b")).distinct())
    tries, more = 8, True
    while True:
        roots = connected_components(links).select(F.col("node").alias("set"), "root")
        if not more:
            return roots
        grouped = others.select("key", "set").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
        mixed_keys = grouped.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least < most").select("key")
        several = grouped.join(mixed_keys, "key", "left_semi").join(sets.select("set", "n_shingles", "short"), "set")
        pairs = materialize(possible_pairs(split_tiles(several, largest_tile), tiles, tries), "pairs", spread=False)
        more = not pairs.filter("more").isEmpty()
        links = links.unionByName(similar(pairs.select("a", "b")))
        tries *= 8


def group_similar_documents(docs: DataFrame, percent: int = 85, shingle_words: int = 4, largest_tile: int = 4096) -> DataFrame:
    """The group of similar texts that each document belongs to.

    Two texts are linked where the intersection of their sets of distinct runs of
    ``shingle_words`` words has at least ``percent`` percent of the members of
    their union; a group is all that links reach. Reads ``doc_id`` and ``text``;
    other columns are ignored. Null texts and texts without words have empty sets
    and are linked with nothing. Equal sets count as one, known by 64 bits of hash.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id of the group;
    null only if all of them are).
    """
    tiles = Tiles(percent)
    described = materialize(describe_sets(docs, tiles, shingle_words), "sets", spread=False)
    roots = link_similar_sets(docs, described, tiles, shingle_words, largest_tile)
    grouped = described.select("doc_id", "n_shingles", "set").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    first = grouped.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "root", "left").select("doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first")).alias("component_id"))
