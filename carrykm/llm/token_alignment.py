"""Aligns the tokens that two tokenizers make of the same texts.

Two tokens are linked where they end at the same byte. For each pair of token
ids an inverted index tells in which documents it is linked, as bitmaps, and the
corpus-wide counts of the pairs go back to the documents along that index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrykm.llm.ranks import Encoder, load_ranks
from carrykm.llm.texts import slices
from carrykm.session import materialize

#: A document's place in its block has 15 bits: 11 for a word of the bitmap and 4 for the bit in it.
BLOCK_DOCS, WORD_BITS = 1 << 15, 16
#: Bytes of text whose postings are gathered before they are written.
BLOCK_BYTES = 16 << 20
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Tokenizers:
    """Both tokenizers, and the number of bytes of each of their tokens."""

    def __init__(self, rank_file: str, piece_file: str) -> None:
        self.first = Encoder(rank_file)
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        ranks = load_ranks(rank_file)
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_sizes[list(ranks.values())] = [len(token) for token in ranks]
        ids = range(self.second.get_piece_size())
        pieces = [self.second.id_to_piece(number) for number in ids]
        self.pieces = [bytes([int(piece[3:-1], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode() for number, piece in zip(ids, pieces)]
        self.second_sizes = np.array([len(piece) for piece in self.pieces])
        # A token's number and the sign after it, which is another one at the end of a group.
        self.names = [f"{number}{sign}" for number in range(len(self.first_sizes)) for sign in ",|"] + [f"{number}{sign}" for number in ids for sign in ",;"]

    def encode(self, texts: list[str | None]) -> tuple[list[int], list[np.ndarray], list[np.ndarray]]:
        """The places of the texts that both tokenizers keep whole, and their ids.
        A space stands before each text."""
        places, first, second = [], [], []
        for place, (text, ids) in enumerate(zip(texts, self.second.encode([text or "" for text in texts], num_threads=1))):
            if text and b"".join(map(self.pieces.__getitem__, ids)) == b" " + text.encode():
                places.append(place)
                first.append(np.frombuffer(self.first.encode(" " + text), "<u4").astype(np.int64))
                second.append(np.array(ids, np.int64))
        return places, first, second

    def align(self, first: list[np.ndarray], second: list[np.ndarray]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``, and for each link of
        all texts the text's number and both ids."""
        a, b = np.concatenate(first), np.concatenate(second)
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        a_cuts, b_cuts = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        a_last, b_last = np.flatnonzero(a_cuts), np.flatnonzero(b_cuts)
        # A group's tokens of the first kind stand before those of the second.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, b_last + 1)[np.cumsum(a_cuts) - a_cuts]] = 2 * a + a_cuts
        order[np.arange(len(b)) + (a_last + 1)[np.cumsum(b_cuts) - b_cuts]] = 2 * (b + len(self.first_sizes)) + b_cuts
        names = list(map(self.names.__getitem__, order.tolist()))
        a_bounds = np.cumsum([0, *map(len, first)])
        bounds = (a_bounds + np.cumsum([0, *map(len, second)])).tolist()
        groups = ["".join(names[start:end])[:-1] for start, end in zip(bounds, bounds[1:])]
        return groups, np.searchsorted(a_bounds, a_last, "right") - 1, a[a_last], b[b_last]


@lru_cache(1)
def tokenizers(rank_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(rank_file, piece_file)


def postings(pair: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An inverted index of links, each given by its pair and its document's place.

    Returns the distinct pairs, how many documents and links each has, where the
    bitmap words of each start (and where the last ones end), and these words. A
    word is 5 bits for a plane, 11 for a place divided by 16, and a bit for each
    of 16 documents. In plane p are the documents whose number of links has bit p
    set. Words without documents are left out.
    """
    found, times = np.unique(pair * BLOCK_DOCS + place, return_counts=True)
    pairs, first = np.unique(found // BLOCK_DOCS, return_index=True)
    owners, words = [], []
    for plane in range(int(times.max(initial=0)).bit_length()):
        own = found[times >> plane & 1 == 1]
        starts = np.flatnonzero(np.diff(own // WORD_BITS, prepend=-1))
        bits = np.bitwise_or.reduceat(1 << own % WORD_BITS, starts) if len(starts) else starts
        own = own[starts]
        owners.append(own // BLOCK_DOCS)
        words.append(plane << 27 | own % BLOCK_DOCS // WORD_BITS << 16 | bits)
    owner, word = np.concatenate(owners or [found]), np.concatenate(words or [found])
    order = np.argsort(owner, kind="stable")
    return pairs, np.diff(np.append(first, len(found))), np.add.reduceat(times, first) if len(first) else first, np.searchsorted(owner[order], np.append(pairs, np.iinfo(np.int64).max)), word[order].astype("<u4")


def index_links(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Documents with their groups, and the postings of blocks of documents.

    A row with a ``place`` is a document, one without is the postings of a pair
    of ids in a block.
    """
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("place", T.IntegerType()), T.StructField("doc_id", docs.schema["doc_id"].dataType),
        *(T.StructField(name, T.LongType()) for name in COUNTS), T.StructField("groups", T.StringType()),
        T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
        T.StructField("documents", T.LongType()), T.StructField("links", T.LongType()), T.StructField("planes", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(rank_file, piece_file)
        kinds, block, size, count, links = None, TaskContext.get().partitionId() << 33, 0, 0, []

        def rows(number: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
            columns["block"] = np.full(number, block)
            return pa.RecordBatch.from_arrays([pa.array(columns[name], kind) if name in columns else pa.nulls(number, kind) for name, kind in kinds], names=schema.names)

        def flush() -> pa.RecordBatch:
            pairs, documents, times, bounds, words = postings(*(np.concatenate(column) for column in zip(*links)))
            planes = pa.Array.from_buffers(pa.binary(), len(pairs), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(words)])
            a, b = np.divmod(pairs, len(both.second_sizes))
            return rows(len(pairs), a=a, b=b, documents=documents, links=times, planes=planes)

        for part in slices(batches, 2 << 20):
            for start in range(0, part.num_rows, BLOCK_DOCS):
                batch = part.slice(start, BLOCK_DOCS)
                if kinds is None:
                    longs, ints = pa.int64(), pa.int32()
                    kinds = list(zip(schema.names, (longs, ints, batch.schema.field("doc_id").type, *[longs] * len(COUNTS), pa.string(), ints, ints, longs, longs, pa.binary())))
                if size >= BLOCK_BYTES or count + batch.num_rows > BLOCK_DOCS:
                    if links:
                        yield flush()
                    block, size, count, links = block + 1, 0, 0, []
                places, first, second = both.encode(batch.column("text").to_pylist())
                numbers, groups = np.zeros((len(COUNTS), batch.num_rows), np.int64), [""] * batch.num_rows
                if places:
                    found, owner, a, b = both.align(first, second)
                    links.append((a * len(both.second_sizes) + b, count + np.array(places)[owner]))
                    linked = np.bincount(owner, minlength=len(places))
                    numbers[:, places] = [len(ids) for ids in first], [len(ids) for ids in second], linked, linked
                    for place, text in zip(places, found):
                        groups[place] = text
                yield rows(batch.num_rows, place=count + np.arange(batch.num_rows), doc_id=batch.column("doc_id"), groups=groups, **dict(zip(COUNTS, numbers)))
                size += batch.column("text").nbytes
                count += batch.num_rows
        if links:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(index: DataFrame) -> DataFrame:
    """Columns: a, b, documents and links of each pair in the whole corpus, and
    whether no other ``a`` has more links with the same ``b``."""
    counts = index.filter("place IS NULL").groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def return_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Each document's sum of the counts of its links, and how many of them have
    the best count. Columns: block, place, n_best, count_sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, np.zeros((2, BLOCK_DOCS), np.int64)

        def done() -> pa.RecordBatch:
            places = np.flatnonzero(sums[1])
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(places), current)), pa.array(places, pa.int32()), *map(pa.array, sums[:, places])], names=["block", "place", "n_best", "count_sum"])

        for batch in slices(batches, column="planes"):
            blocks = batch.column("block").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if current is not None and blocks[start] != current:
                    yield done()
                    sums[:] = 0
                current = blocks[start]
                own = batch.slice(start, end - start)
                planes = own.column("planes").to_pylist()
                words = np.frombuffer(b"".join(planes), "<u4").astype(np.int64)
                row = np.repeat(np.arange(len(planes)), [len(plane) // 4 for plane in planes])
                times, first = 1 << (words >> 27), (words >> 16 & 2047) * WORD_BITS
                best, total = times * own.column("best").to_numpy(zero_copy_only=False)[row], times * own.column("links").to_numpy()[row]
                for bit in range(WORD_BITS):
                    held = np.flatnonzero(words >> bit & 1)
                    np.add.at(sums[0], first[held] + bit, best[held])
                    np.add.at(sums[1], first[held] + bit, total[held])
        if current is not None:
            yield done()

    scored = index.filter("place IS NULL").select("a", "b", "block", "planes").join(counts, ["a", "b"]).select("block", "planes", "links", "best")
    return scored.repartition("block").sortWithinPartitions("block").mapInArrow(run, "block long, place int, n_best long, count_sum long")


def align_documents(docs: DataFrame, rank_file: str, piece_file: str, shown: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and of a piece model (B)
    match in each whole text, with a space before it.

    Reads ``doc_id`` and ``text``; other columns are ignored. Special tokens'
    strings are plain text. Texts that are null or empty, or that a tokenizer
    changes, have no tokens: zeros and no groups. Repeated rows count once each.

    Columns: doc_id, n_a, n_b (tokens), n_groups (stretches between places where
    tokens of both end), n_links (pairs of tokens that end together), groups
    (their ids, as ``a1,a2|b1;a3|b2,b3``), n_best (links whose pair of ids is
    linked as often in the corpus as any pair with the same B id) and count_sum
    (over links: how many links of the corpus have the same pair). The groups are
    longer than the texts; ``shown`` turns them into what is to be kept of them.
    """
    index = materialize(index_links(docs, rank_file, piece_file).withColumn("groups", shown(F.col("groups"))), "alignment", spread=False)
    scores = return_scores(index, pair_counts(index))
    aligned = index.filter("place IS NOT NULL").join(scores, ["block", "place"], "left")
    return aligned.select("doc_id", *COUNTS, "groups", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")))
