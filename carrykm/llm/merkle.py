"""Fingerprints of documents as hash trees.

A text's sections hold paragraphs (lines) and these hold sentences. Each node's
hash is made of its children's, so equal roots mean equal texts, and only the
branches that differ have to be followed to find an edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrykm.session import materialize

#: Paragraphs in a section.
SECTION = 8


def hash_tree(text: Column) -> Column:
    """Struct of root, sections, paragraphs (arrays of hashes in order) and
    sentences (the distinct hashes of all sentences)."""
    sentences = F.transform(F.split(text, "\n", -1), lambda line: F.transform(F.split(line, "(?<=[.!?]) ", -1), lambda sentence: F.xxhash64(sentence)))
    # Each step is a struct, so that no array is worked out twice.
    return F.transform(F.array(sentences), lambda parts: F.struct(F.transform(parts, lambda own: F.xxhash64(own)).alias("paragraphs"), F.array_distinct(F.flatten(parts)).alias("sentences")))[0]


def with_sections(tree: Column) -> Column:
    count = F.ceil(F.size(tree["paragraphs"]) / SECTION).cast("int")
    sections = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(F.slice(tree["paragraphs"], i * SECTION + 1, F.lit(SECTION))))
    return F.struct(F.xxhash64(sections).alias("root"), sections.alias("sections"), tree["paragraphs"].alias("paragraphs"), tree["sentences"].alias("sentences"))


def fingerprint(tree: Column) -> Column:
    """The root and, after a colon, the first half of each sentence's hash."""
    def digits(value: Column, length: int) -> Column:
        return F.substring(F.lower(F.lpad(F.hex(value), 16, "0")), 1, length)

    return F.concat(digits(tree["root"], 16), F.lit(":"), F.array_join(F.transform(tree["sentences"], lambda value: digits(value, 8)), ""))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal roots, else the share of distinct sentences in common."""
    common = 2 * F.size(F.array_intersect(a["sentences"], b["sentences"])) / (F.size(a["sentences"]) + F.size(b["sentences"]))
    return F.when(a["root"] == b["root"], 1.0).otherwise(common)


def first_difference(a: Column, b: Column) -> Column:
    """Number of the first paragraph, from 0, in which two trees differ; null if
    they are equal. Paragraphs are compared only in the first section that
    differs."""
    def first(x: Column, y: Column) -> Column:
        return F.array_position(F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q)), F.lit(True)).cast("int") - 1

    section = first(a["sections"], b["sections"])
    inside = first(*(F.slice(tree["paragraphs"], section * SECTION + 1, F.lit(SECTION)) for tree in (a, b)))
    return F.when(a["root"] != b["root"], section * SECTION + inside)


def next_documents(rows: DataFrame) -> DataFrame:
    """For each ``key`` the key of the next row by descending doc_id and key; the
    first follows the last. Nulls come last.

    Rows are sorted over the whole cluster and written with the number of their
    part, so that neighbours lie in one part but for the parts' ends, which are
    linked in a table with one row for each part.
    """
    ordered = rows.select("doc_id", "key", "n_chars").distinct().repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key")
    parts = materialize(ordered.withColumn("part", F.spark_partition_id()), "order", spread=False)
    row = F.struct("doc_id", "key")
    ends = parts.groupBy("part").agg(F.max(row).alias("end"))
    highest = F.max("end").over(Window.partitionBy())
    ends = ends.select("part", F.coalesce(F.lag("end").over(Window.orderBy("part")), highest)["key"].alias("before_part"))
    before = F.lag("key").over(Window.partitionBy("part").orderBy("doc_id", "key"))
    return parts.withColumn("before", before).join(ends, "part").select("key", "n_chars", F.coalesce("before", "before_part").alias("next_key"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited form of it, whose last half (rounded
    down) gives way to the start of the next document by descending doc_id.

    Reads ``doc_id`` and ``text``; other columns are ignored and a null text is
    empty. Rows that share a doc_id are ordered by a hash of their text; exact
    copies of a row have the same next document. Columns: doc_id, n_chars,
    next_id, edited, tree, edited_tree, next_tree.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.unhex(F.md5(F.concat_ws(":", "doc_id", text))).alias("key"), text.alias("text"))
    following = next_documents(rows.withColumn("n_chars", F.length("text")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    starts = (
        rows.join(following.select(F.col("key").alias("owner"), "n_chars", F.col("next_key").alias("key")), "key")
        .select("owner", F.col("doc_id").alias("next_id"), F.substring("text", F.lit(1), half).alias("start"), hash_tree(F.col("text")).alias("next_tree"))
        .dropDuplicates(["owner"])
    )
    own = rows.join(starts, F.col("key") == F.col("owner")).withColumn("n_chars", F.length("text"))
    edited = own.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), "start"))
    trees = edited.select("doc_id", "n_chars", "next_id", "edited", hash_tree(F.col("text")).alias("tree"), hash_tree(F.col("edited")).alias("edited_tree"), "next_tree")
    return trees.select("doc_id", "n_chars", "next_id", "edited", *(with_sections(F.col(name)).alias(name) for name in ("tree", "edited_tree", "next_tree")))
