"""Finds phrases whose words stand together more often than by chance.

Phrases are counted by dynamic itemset counting: shards of the corpus are read in
turn, over and over. A phrase starts to be counted once both phrases that are one
word shorter have reached the threshold, and stops after one full turn. So
phrases of all lengths are counted in the same scans, and few rare ones ever are.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carrykm.llm.repeats import MULTIPLIERS, mixed
from carrykm.llm.texts import slices, text_bytes
from carrykm.session import materialize, scratch_path

#: Between words, and between pieces of text that no phrase crosses.
SPACES, BREAKS = b" \t", b".,;:!?\n\v\f\r"
#: Stands for a break among words. No UTF-8 text has this byte.
BREAK = b"\xff"
TO_LOWER = bytes.maketrans(bytes(range(65, 91)) + BREAKS, bytes(range(97, 123)) + BREAK * len(BREAKS))
#: What a task returns for phrases that it counts: a hash, 8 * the step after
#: which the phrase is counted + its number of words, and the count.
COUNTED = "phrase long, kind int, n long"


class Phrases:
    """The phrases of some texts of one language. ``reached`` tells for each slot
    (a phrase's hash modulo the number of slots) in which step a phrase of that
    slot reached the threshold first, 0 if none has."""

    def __init__(self, lang: str, texts: list[bytes], reached: np.ndarray) -> None:
        self.reached = reached
        codes_of: defaultdict[bytes, int] = defaultdict()
        codes_of.default_factory = codes_of.__len__
        self.stop = codes_of[BREAK]
        tokens = BREAK.join(texts).translate(TO_LOWER).replace(BREAK, b" " + BREAK + b" ").split()
        self.codes = np.fromiter(map(codes_of.__getitem__, tokens), np.int32, len(tokens))
        self.words = [b"", *list(codes_of)[1:]]
        self.hashes = np.array([xxh64_intdigest(word) for word in codes_of], np.uint64)[self.codes]
        # Hashed otherwise than words: "de" in Spanish is not "es" in German.
        self.seed = np.uint64(xxh64_intdigest(lang, seed=1))

    def since(self, hashes: np.ndarray) -> np.ndarray:
        return self.reached[hashes & np.uint64(len(self.reached) - 1)]

    def hashes_at(self, places: np.ndarray, length: int) -> np.ndarray:
        found = mixed(self.hashes[places] + self.seed)
        for k in range(1, length):
            found = mixed(found * MULTIPLIERS[0] + self.hashes[places + k])
        return found

    def by_length(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: where phrases start both of whose shorter phrases
        have reached the threshold, their hashes, and the step in which the last
        of all these did."""
        places = np.flatnonzero(self.codes != self.stop)
        start, hashes = np.zeros(len(places), np.uint8), self.hashes_at(places, 1)
        yield 1, places, hashes, start
        for length in range(2, longest + 1):
            since = self.since(hashes)
            inside = (since > 0) & (places + length <= len(self.codes))
            inside[inside] = self.codes[places[inside] + length - 1] != self.stop
            places, hashes, start = places[inside], hashes[inside], np.maximum(start, since)[inside]
            since = self.since(self.hashes_at(places + 1, length - 1))
            inside = since > 0
            places, start = places[inside], np.maximum(start, since)[inside]
            hashes = mixed(hashes[inside] * MULTIPLIERS[0] + self.hashes[places + length - 1])
            yield length, places, hashes, start


def texts_by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in slices(batches):
        found = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch)):
            found[lang].append(text)
        yield from found.items()


def count_phrases(docs: DataFrame, least: int, longest: int, shards: int, slots: int) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more.

    A phrase is due for one whole turn of ``shards`` steps after both shorter
    phrases have reached ``least``. Counts travel as hashes of 64 bits, and those
    of phrases whose turn is over are not read again. The table of slots is all
    that tasks share and the driver gathers. Its size is fixed. Phrases that share
    a slot are counted without need at worst: what is entered never changes, so
    every phrase still has its whole turn.

    Columns: lang, words, phrase, n. Rows without a phrase have the number of
    all words of a language.
    """
    if slots & (slots - 1) or longest > 7 or longest * shards > 120:
        raise ValueError("slots must be a power of two, phrases at most 7 words long, and steps at most 120")
    spark = docs.sparkSession
    shard_path, count_path, often_path = (scratch_path(spark, name) for name in ("phrase-shards", "phrase-counts", "phrases"))
    dealt = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
    dealt.write.partitionBy("shard").parquet(shard_path)
    texts = spark.read.schema(dealt.schema).parquet(shard_path)
    reached, step, last = np.zeros(slots, np.uint8), 0, 0
    start, words = F.shiftright("kind", 3), F.col("kind").bitwiseAND(7)
    while step < last + shards:
        step += 1
        shared = spark.sparkContext.broadcast(zlib.compress(reached.tobytes(), 1))
        count_shard(texts.filter(F.col("shard") == (step - 1) % shards), shared, step, shards, longest).write.parquet(f"{count_path}/step={step}")
        shared.destroy()
        counts = spark.read.schema(COUNTED).parquet(*(f"{count_path}/step={k}" for k in range(max(1, step - shards + 1), step + 1)))
        often = counts.filter(start >= step - shards).groupBy("phrase", "kind").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        often.withColumn("whole", start == step - shards).write.parquet(f"{often_path}/step={step}")
        new = slot_bits(spark.read.parquet(f"{often_path}/step={step}").filter(words < longest), slots) & (reached == 0)
        if new.any():
            reached[new], last = step, step
    often = spark.read.parquet(*(f"{often_path}/step={k}" for k in range(1, step + 1))).filter("whole").select("phrase", "n")
    named = name_phrases(texts, slot_bits(often, slots), reached, longest)
    names = named.filter("hash IS NOT NULL").groupBy("hash").agg(F.min(F.struct("lang", "words", "phrase")).alias("name"))
    sizes = named.filter("hash IS NULL").groupBy("lang").agg(F.lit(0).alias("words"), F.lit(None).cast("string").alias("phrase"), F.sum("words").alias("n"))
    return often.withColumnRenamed("phrase", "hash").join(names, "hash").select("name.*", "n").unionByName(sizes)


def count_shard(shard: DataFrame, reached: Broadcast[bytes], step: int, shards: int, longest: int) -> DataFrame:
    """What is due in one step. ``reached`` is the compressed table of slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(zlib.decompress(reached.value), np.uint8)
        for lang, texts in texts_by_lang(batches):
            for length, _, hashes, start in Phrases(lang, texts, table).by_length(longest):
                due = (start < step) & (step <= start + shards)
                found, first, times = np.unique(hashes[due], return_index=True, return_counts=True)
                kind = 8 * start[due][first].astype(np.int32) + length
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(kind), pa.array(times)], names=["phrase", "kind", "n"])

    return shard.select("lang", "text").mapInArrow(run, COUNTED)


def name_phrases(texts: DataFrame, wanted: np.ndarray, reached: np.ndarray, longest: int) -> DataFrame:
    """The words behind the hashes of phrases in the slots ``wanted``, written
    once. Rows without a hash have a number of words read."""
    shared = texts.sparkSession.sparkContext.broadcast(zlib.compress(np.stack([reached, wanted]).tobytes(), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, named = np.frombuffer(zlib.decompress(shared.value), np.uint8).reshape(2, -1)
        for lang, own in texts_by_lang(batches):
            phrases = Phrases(lang, own, table)
            words = pa.array(phrases.words, pa.binary()).cast(pa.string())
            for length, places, hashes, _ in phrases.by_length(longest):
                if length == 1:
                    yield pa.RecordBatch.from_pylist([{"hash": None, "lang": lang, "words": len(places), "phrase": None}], schema)
                found, first = np.unique(hashes, return_index=True)
                own_slot = named[found & np.uint64(len(named) - 1)] > 0
                found, first = found[own_slot], places[first[own_slot]]
                parts = [words.take(pa.array(phrases.codes[first + k])) for k in range(length)]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array([lang] * len(found), pa.string()), pa.array(np.full(len(found), length)), pc.binary_join_element_wise(*parts, " ")], schema=schema)

    schema = pa.schema([("hash", pa.int64()), ("lang", pa.string()), ("words", pa.int64()), ("phrase", pa.string())])
    named = materialize(texts.select("lang", "text").mapInArrow(run, "hash long, lang string, words long, phrase string"), "phrase-names", spread=False)
    shared.destroy()
    return named


def slot_bits(phrases: DataFrame, slots: int) -> np.ndarray:
    """Which slots the phrases have, put together from one bitmap of 4 KB for
    each 32,768 slots."""
    slot = F.col("phrase").bitwiseAND(slots - 1) + 1
    maps = phrases.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = np.zeros(-(-slots // 32768) * 4096, np.uint8)
    for row in maps.toLocalIterator():
        found[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return np.unpackbits(found, bitorder="little")[:slots].astype(bool)


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, shards: int = 2, slots: int = 1 << 24) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur
    than their parts would by chance.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are
    ignored. Letters A to Z count as small ones. Phrases have 2 to ``longest``
    words of one piece of text and occur ``least`` times or more; repeated rows
    count each time. A phrase is cut in two where that makes its score
    floor(1000 * a * n / (l * r)) lowest: it occurs ``a`` times, its parts ``l``
    and ``r`` times, and the language has ``n`` words. Phrases that only ever
    occur within one longer phrase are left out.

    Columns: lang, rank, phrase, a, l, r, n, score.
    """
    counts = materialize(count_phrases(docs, least, longest, shards, slots), "phrases", spread=False)
    sizes = counts.filter("phrase IS NULL").select("lang", "n")
    frequent = counts.filter("phrase IS NOT NULL").select("lang", F.col("words").cast("int").alias("words"), "phrase", F.col("n").alias("a"))
    phrases = frequent.filter("words > 1")
    split = F.split("phrase", " ")

    def words(first: int | F.Column, count: F.Column) -> F.Column:
        return F.array_join(F.slice(split, first, count), " ")

    shorter = F.explode(F.array(words(1, F.col("words") - 1), words(2, F.col("words") - 1)))
    within = phrases.filter("words > 2").select("lang", shorter.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(within, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < a")

    cuts = own.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", words(1, F.col("k")).alias("left"), words(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    part = frequent.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    cuts = cuts.join(part, ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"]).join(sizes, "lang")
    score = F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
