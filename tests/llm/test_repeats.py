"""Repeat removal, fingerprints and near copies against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carrykm.llm import byte_repeats
from carrykm.llm.byte_repeats import remove_repeated_bytes, remove_repeated_passages
from carrykm.llm.merkle import compare_with_edits, first_difference, likeness
from carrykm.llm.repeats import text_key
from carrykm.llm.simhash import fingerprints, group_near_copies, keep_one_of_near_copies
from carrykm.llm.texts import flat_text
from carrykm.llm.word_repeats import remove_repeated_words


def brute(texts, window):
    times = Counter(text[i:i + window] for text in texts for i in range(len(text) - window + 1))
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - window + 1):
            if times[text[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        yield len(text), sum(gone), [unit for unit, out in zip(text, gone) if not out]


@pytest.mark.parametrize("largest_bucket", [2000, 5, 1])
def test_repeats_equal_brute_force(spark, largest_bucket):
    chance = random.Random(5)
    texts = [" ".join(chance.choice("a b cc é".split()) for _ in range(chance.randint(0, 30))) for _ in range(60)]
    texts += [None, "", "x " * 20, "q w e r t y u i", "q w e r t y u i"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = docs.select("doc_id", text_key().alias("key"))
    words = {row.doc_id: row for row in keys.join(remove_repeated_words(docs, 5, largest_bucket), "key").collect()}
    for number, (size, removed, kept) in enumerate(brute([tuple((text or "").encode().split()) for text in texts], 5)):
        assert (words[number].n_units, words[number].n_removed, bytes(words[number].kept)) == (size, removed, b" ".join(kept))
    passages = {row.doc_id: row for row in keys.join(remove_repeated_passages(docs, 5, largest_bucket), "key").collect()}
    assert all((passages[n].n_removed, passages[n].n_spans, passages[n].kept.split()) == (row.n_removed, row.n_spans, row.kept.split()) for n, row in words.items())
    data = {row.doc_id: row for row in keys.join(remove_repeated_bytes(docs, 20, largest_bucket), "key").collect()}
    for number, (size, removed, kept) in enumerate(brute([(text or "").encode() for text in texts], 20)):
        assert (data[number].n_units, data[number].n_removed, bytes(data[number].kept)) == (size, removed, bytes(kept))


def test_prefix_free_parsing_equals_brute_force(monkeypatch):
    chance = random.Random(3)
    monkeypatch.setattr(byte_repeats, "TRIGGER", 4)
    for sparsity in (4, 16, 64) * 40:
        monkeypatch.setattr(byte_repeats, "SPARSITY", sparsity)
        base = bytes(chance.choice(b"abcd") for _ in range(300))
        pieces = [base[a:a + chance.randint(60, 200)] for a in (chance.randint(0, 99) for _ in range(6))] + [b"ab" * 50]
        counts = np.array([chance.randint(1, len(piece) - 49) for piece in pieces])
        times = Counter(piece[i:i + 50] for piece, n in zip(pieces, counts) for i in range(n))
        expected = [times[piece[i:i + 50]] > 1 for piece, n in zip(pieces, counts) for i in range(n)]
        data, offsets = flat_text(pa.array(pieces, pa.binary()))
        assert byte_repeats.repeated_strings(data, offsets, counts, 50).tolist() == expected


def test_near_copies_equal_brute_force(spark, odd_docs):
    chance = random.Random(4)
    words = [str(n) for n in range(400)]
    texts = [" ".join(words)]
    for _ in range(40):
        changed = list(words)
        for _ in range(chance.randint(0, 12)):
            changed[chance.randrange(400)] = "new"
        texts.append(" ".join(changed))
    prints = [int(value) for value in fingerprints([text.encode() for text in texts], 3)]
    roots = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            roots[a] = min(roots[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in group_near_copies(docs).collect()}
    assert [found[number] for number in range(len(texts))] == roots and 1 < len(set(roots)) < len(texts)
    kept = keep_one_of_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 3, 5, 6, 7]
    assert group_near_copies(odd_docs.limit(0)).count() == 0


def test_hash_trees_locate_edits(spark, odd_docs):
    rows = compare_with_edits(odd_docs).select("doc_id", "n_chars", "edited", "next_id", likeness(F.col("tree"), F.col("edited_tree")).alias("near"), first_difference(F.col("tree"), F.col("edited_tree")).alias("place")).collect()
    assert len(rows) == odd_docs.count()
    by_id = {row.doc_id: row for row in rows}
    assert (by_id[7].next_id, by_id[7].edited[7500:]) == (6, "x" * 5000)
    assert (by_id[4].near, by_id[4].place, by_id[3].n_chars) == (1.0, None, 0)
    assert 0 < by_id[1].near < 1 and compare_with_edits(odd_docs.limit(0)).count() == 0
