"""Finds near copies of texts by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from carrykm.llm.components import connected_components
from carrykm.llm.texts import slices, text_bytes
from carrykm.session import materialize

SEED = 42


def shingle_hashes(data: bytes, length: int) -> list[int]:
    """Hashes of all runs of ``length`` words, repeats included; of all words if
    there are fewer. Words stand between ASCII white space; A to Z count as a to z."""
    words = data.lower().split()
    if len(words) <= length:
        return [xxh64_intdigest(b" ".join(words), SEED)] if words else []
    text = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    return [xxh64_intdigest(text[start:end - 1], SEED) for start, end in zip(starts, ends[length - 1:])]


def fingerprints(texts: list[bytes], length: int) -> np.ndarray:
    """A 64-bit number for each text: a bit is set if it is in over half of the
    text's shingle hashes. A text without words has 0."""
    hashes = [shingle_hashes(data, length) for data in texts]
    counts = np.array([len(own) for own in hashes])
    found = np.zeros(len(texts), np.uint64)
    if counts.any():
        flat = np.array([h for own in hashes for h in own], "<u8")
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = counts > 0
        starts = (np.cumsum(counts) - counts)[full]
        sums = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        found[full] = np.packbits(2 * sums > counts[full, None], axis=1, bitorder="little").view("<u8").ravel()
    return found


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Columns: doc_id, copy (a hash of doc_id and text, the same for repeated
    rows), fingerprint (a signed long). A null text is empty."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("copy", T.LongType()), T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            found = fingerprints(text_bytes(batch), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), pa.array(found)], names=schema.names)

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("copy"), "text").mapInArrow(run, schema)


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links that connect all fingerprints at 2 or fewer differing bits.

    Two such fingerprints meet in a number that differs from each in at most one
    bit. So each is listed under itself and under its 64 variants with one bit
    changed, and those listed under the same number are linked to the smallest
    of them. At most 65 fingerprints can meet in one number, so no group is large
    and pairs are never formed. Columns: a, b.
    """
    value = F.col("fingerprint")
    variants = F.array(value, *(value.bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63))) for bit in range(64)))
    listed = distinct.select(value.alias("a"), F.explode(variants).alias("variant"))
    met = listed.withColumn("b", F.min("a").over(Window.partitionBy("variant")))
    return met.filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)).select("a", "b").distinct()


def near_copy_groups(prints: DataFrame) -> DataFrame:
    """For each distinct fingerprint, the first row of its group: the one with
    the smallest doc_id (nulls last), then the smallest ``copy``."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "copy"))
    distinct = materialize(prints.groupBy("fingerprint").agg(first.alias("first")), "fingerprints", spread=False)
    roots = connected_components(near_fingerprints(distinct))
    members = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    return members.join(members.groupBy("root").agg(F.min("first").alias("group_first")), "root").select("fingerprint", "group_first")


def group_near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The group of near copies of each document.

    Fingerprints link at 2 or fewer differing bits, and a group is all that links
    reach. Reads ``doc_id`` and ``text``; other columns are ignored. Texts
    without words, and null texts, have fingerprint 0 and are linked like any
    other. Columns: doc_id, fingerprint (a signed long), component_id (the
    smallest doc_id of the group; null only if all of them are).
    """
    prints = materialize(fingerprint_documents(docs, shingle_words), "fingerprints", spread=False)
    return prints.join(near_copy_groups(prints), "fingerprint").select("doc_id", "fingerprint", F.col("group_first.doc_id").alias("component_id"))


def keep_one_of_near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The row with the smallest doc_id of each group, with all columns. Of
    rows that repeat that doc_id and text, one stays."""
    prints = materialize(fingerprint_documents(docs, shingle_words), "fingerprints", spread=False)
    kept = near_copy_groups(prints).select(F.col("group_first.copy").alias("kept_copy")).distinct()
    whole = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("copy"))
    return whole.join(kept, F.col("copy") == F.col("kept_copy"), "left_semi").dropDuplicates(["copy"]).select("row.*")
