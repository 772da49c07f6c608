"""Judges texts by rules on their words and by their perplexity."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrykm.llm.gram_costs import with_text_costs
from carrykm.llm.repeats import text_key

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
#: The usual band of perplexity, as shares of the language's median. It keeps 99 of
#: 100 good texts, and 3 of 100 made of random characters that follow each other in
#: the usual way.
LOWER, UPPER = 0.7, 1.25
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(data: bytes) -> tuple[int, ...]:
    """COUNTS of a text's UTF-8 bytes. Words are what stands between ASCII white
    space."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated, covered = 0, 0
    if len(times) < len(windows):
        for place, window in enumerate(windows):
            if times[window] > 1:
                repeated += place + 3 - max(place, covered)
                covered = place + 3
    return len(words), len(data.translate(None, SPACES).decode()), len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated


def base_fails(n_words: int, n_repeat_words: int) -> bool:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return n_words < 50 or 100 * n_repeat_words > 50 * n_words


def measure(docs: DataFrame) -> DataFrame:
    """COUNTS, base_failed and perplexity (null without characters) of each row of
    ``docs``, with its ``lang`` and a struct ``row`` of all its other columns but
    ``text``."""
    others = [name for name in docs.columns if name not in ("lang", "text")]
    rows = docs.select("lang", "text", F.struct(*others).alias("row"))
    own = ["lang", "row"]
    schema = T.StructType([
        *rows.select(*own).schema, *(T.StructField(name, T.LongType()) for name in COUNTS),
        T.StructField("base_failed", T.BooleanType()),
    ])

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = [text_counts((text or "").encode()) for text in batch.column("text").to_pylist()]
        failed = [base_fails(row[0], row[-1]) for row in counts]
        columns = [pa.array([row[k] for row in counts], pa.int64()) for k in range(len(COUNTS))]
        return pa.RecordBatch.from_arrays([*(batch.column(name) for name in own), *columns, pa.array(failed, pa.bool_())], names=schema.names)

    return with_text_costs(rows, judge, schema).withColumn("perplexity", F.exp("cost")).drop("cost")


def with_verdict(measured: DataFrame, lower: float, upper: float) -> DataFrame:
    """Add ``kept``: whether a text passes the base rules and its perplexity is in
    its language's band around the median of all texts that pass them."""
    usual = measured.filter(~F.col("base_failed")).groupBy(F.col("lang").alias("usual_lang")).agg(F.percentile_approx("perplexity", 0.5).alias("usual"))
    kept = ~F.col("base_failed") & F.coalesce((F.col("perplexity") / F.col("usual")).between(lower, upper), F.lit(True))
    return measured.join(F.broadcast(usual), F.col("lang").eqNullSafe(F.col("usual_lang")), "left").withColumn("kept", kept)


def judge_documents(docs: DataFrame, lower: float = LOWER, upper: float = UPPER) -> DataFrame:
    """Counts and a verdict for each text.

    A text is kept if it passes the base rules and its perplexity is between
    ``lower`` and ``upper`` times its language's median. The models (see
    ``gram_costs``) are of all texts, one for each language; the texts without a
    language share one. Reads ``doc_id``, ``lang`` and ``text``; other columns are
    ignored. A null text has no words and fails.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, perplexity, lang.
    """
    judged = with_verdict(measure(docs.select("doc_id", "lang", "text")), lower, upper)
    return judged.select("row.doc_id", *COUNTS, "base_failed", "kept", "perplexity", "lang")


def keep_good_documents(docs: DataFrame, lower: float = LOWER, upper: float = UPPER) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all columns.

    Equal texts of a language have the same verdict, so verdicts are kept with
    the texts' keys, and no copy of the texts lies beside them."""
    judged = with_verdict(measure(docs.select("lang", "text", text_key().alias("key"))), lower, upper)
    kept = judged.filter("kept").select(F.col("lang").alias("kept_lang"), F.col("row.key").alias("kept_key")).distinct()
    return docs.join(kept, (text_key() == F.col("kept_key")) & F.col("lang").eqNullSafe(F.col("kept_lang")), "left_semi")
