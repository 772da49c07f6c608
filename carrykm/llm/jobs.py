"""Jobs over whole tables. Each takes the session and the folder that holds
the tables, and returns one row per document or piece with digests of the
operators' outputs, small enough to compare between runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrykm.llm.byte_repeats import remove_repeated_bytes
from carrykm.llm.bpe import decode_documents, encode_documents
from carrykm.llm.collocations import mine_collocations
from carrykm.llm.jaccard_join import group_similar_documents
from carrykm.llm.language_id import identify_languages
from carrykm.llm.merkle import compare_with_edits, fingerprint, first_difference, likeness
from carrykm.llm.packing import pack_documents
from carrykm.llm.quality_rules import COUNTS, judge_documents
from carrykm.llm.repeats import text_key
from carrykm.llm.secret_scan import BASE_RULES, find_secrets
from carrykm.llm.simhash import group_near_copies
from carrykm.llm.token_alignment import align_documents
from carrykm.llm.word_repeats import remove_repeated_words
from carrykm.sources.tables import read_table

#: The byte-level vocabulary in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_50k.tiktoken"


#: The piece vocabulary in the same folder.
PIECE_FILE = "piece_bpe_32k.model"


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training windows."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), rank_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window_tokens", "step_id")


def identify_corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's language. The models learn from labelled documents but for
    one in five, chosen by a checksum of its id, which are held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    found = identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def judge_corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, the base rules' verdict and the final one for each text."""
    return judge_documents(read_table(spark, tables_dir, "documents")).select("doc_id", *COUNTS, "base_failed", "kept", "perplexity")


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each text's token ids and of what they decode to."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), rank_file())
    decoded = decode_documents(encoded, rank_file())
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def scan_corpus_for_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each text: counts of the base kinds, and all spans as
    ``kind:start:end``."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(of(*kinds)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def group_corpus_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's fingerprint and the group of near copies that it belongs to."""
    found = group_near_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def digest_of_kept(docs: DataFrame, cut: DataFrame, *counts: tuple[str, str]) -> DataFrame:
    """Each row's counts and a digest of what its text keeps."""
    digests = cut.select("key", *(F.col(name).alias(alias) for name, alias in counts), F.sha2("kept", 256).alias("kept_sha256"))
    return docs.select("doc_id", text_key().alias("key")).join(digests, "key").drop("key")


def remove_corpus_word_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text keeps when sequences of 35 words that occur twice go."""
    docs = read_table(spark, tables_dir, "documents")
    return digest_of_kept(docs, remove_repeated_words(docs), ("n_units", "n_words"), ("n_removed", "n_removed"))


def remove_corpus_byte_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text keeps when strings of 400 bytes that occur twice go."""
    docs = read_table(spark, tables_dir, "documents")
    return digest_of_kept(docs, remove_repeated_bytes(docs), ("n_units", "n_bytes"), ("n_removed", "n_removed"), ("n_spans", "n_spans"))


def fingerprint_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each text and of an edited form, how alike they are, and
    in which paragraph the edit starts."""
    tree, edited, following = F.col("tree"), F.col("edited_tree"), F.col("next_tree")
    return compare_with_edits(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(tree).alias("fingerprint"), fingerprint(edited).alias("edited_fingerprint"),
        likeness(tree, edited).alias("near_edited"), likeness(tree, following).alias("near_next"),
        first_difference(tree, edited).alias("edited_paragraph"), "next_id",
    )


def align_corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of both vocabularies match in each text, and how usual
    their pairs are in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = align_documents(docs, rank_file(), piece_file(), lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return aligned.withColumnRenamed("groups", "groups_sha256")


def mine_corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words stand together most beyond chance."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))


def group_corpus_by_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each text by the overlap of its sets of word runs."""
    return group_similar_documents(read_table(spark, tables_dir, "documents"))
