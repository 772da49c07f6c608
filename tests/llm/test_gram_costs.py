"""Language models against modified Kneser-Ney smoothing in plain Python."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carrykm.llm.gram_costs import ORDER, count_runs
from carrykm.llm.quality_rules import judge_documents


def levels_of(texts, known):
    """Counts of runs of ORDER characters, then of the different characters before
    each shorter run. Runs in ``known`` that these texts lack count 0."""
    counts = Counter({gram: 0 for gram in known})
    for text in texts:
        padded = " " * (ORDER - 1) + text
        counts.update(padded[i:i + ORDER] for i in range(len(text)))
    levels = {ORDER: counts}
    for size in range(ORDER - 1, 0, -1):
        levels[size] = Counter()
        for gram, n in levels[size + 1].items():
            levels[size][gram[1:]] += n > 0
    return levels


def plain_model(levels):
    steps, total, taken = {}, defaultdict(int), defaultdict(float)
    for size, counts in levels.items():
        n = [sum(times == k for times in counts.values()) for k in range(1, 5)]
        steps[size] = [0.75] * 3
        if all(n):
            y = n[0] / (n[0] + 2 * n[1])
            steps[size] = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3)]
        for gram, times in counts.items():
            total[size, gram[:-1]] += times
            taken[size, gram[:-1]] += steps[size][min(times, 3) - 1] if times else 0

    def chance(gram):
        if not gram:
            return 1 / len(levels[1])
        size, before = len(gram), gram[:-1]
        if not total[size, before]:
            return chance(gram[1:])
        times = levels[size][gram]
        own = times - steps[size][min(times, 3) - 1] if times else 0
        return (own + taken[size, before] * chance(gram[1:])) / total[size, before]

    return chance


def test_perplexity_equals_plain_smoothing(spark, odd_docs):
    chance = random.Random(3)
    rows = [(row.doc_id, row.lang, row.text) for row in odd_docs.collect()]
    for k in range(120):
        lang = chance.choice(["en", "de", None])
        rows.append((100 + k, lang, "".join(chance.choice("aab cde é漢\U0001f600\n"[:5 + k % 8]) for _ in range(chance.randint(0, 200)))))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(4)
    folds = {(row.lang, row.text): row.fold for row in docs.select("lang", "text", F.expr("pmod(xxhash64(text), 2)").alias("fold")).collect()}
    models = {}
    for lang in ("en", "de", None):
        texts = {fold: [text for _, of, text in rows if of == lang and text and folds[of, text] == fold] for fold in (0, 1)}
        known = set().union(*(levels_of(texts[fold], ())[ORDER] for fold in (0, 1)))
        for fold in (0, 1):
            models[lang, fold] = plain_model(levels_of(texts[1 - fold], known))
    wanted = []
    for doc_id, lang, text in rows:
        if text:
            padded = " " * (ORDER - 1) + text
            cost = sum(-math.log(models[lang, folds[lang, text]](padded[i:i + ORDER])) for i in range(len(text))) / len(text)
        wanted.append((str(doc_id), math.exp(cost) if text else -1.0))
    found = [(str(row.doc_id), -1.0 if row.perplexity is None else row.perplexity) for row in judge_documents(docs).collect()]
    assert [key for key, _ in sorted(found)] == [key for key, _ in sorted(wanted)]
    assert [value for _, value in sorted(found)] == pytest.approx([value for _, value in sorted(wanted)], rel=1e-4)


def test_rejects_noise_of_usual_characters(spark, data_root):
    """Each made-up text follows the pairs of characters of one language. A model of
    few texts tells less: of a tenth of these documents, it rejects only 70 %."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("text IS NOT NULL").select("doc_id", "lang", "text")
    chance = random.Random(1)
    sample = "\n".join(row.text for row in docs.filter("lang = 'en'").orderBy("doc_id").collect())[:400_000]
    after = defaultdict(list)
    for i in range(len(sample) - 2):
        after[sample[i:i + 2]].append(sample[i + 2])
    noise = []
    for k in range(20):
        text = "th"
        while len(text) < 1500:
            text += chance.choice(after.get(text[-2:], " "))
        noise.append((-1 - k, "en", text))
    judged = judge_documents(docs.unionByName(spark.createDataFrame(noise, docs.schema)))
    kept = judged.filter("NOT base_failed").select("doc_id", "kept").toPandas()
    assert np.mean(kept.kept[kept.doc_id < 0]) <= 0.2
    assert np.mean(kept.kept[kept.doc_id >= 0]) >= 0.97


def test_rare_runs_cost_the_same(spark, odd_docs, monkeypatch):
    """Whether a run is among those that tasks share changes no perplexity."""
    def perplexities():
        return sorted((str(row.doc_id), row.perplexity or -1.0) for row in judge_documents(odd_docs).collect())

    wanted = perplexities()
    for most in (0, 30):
        monkeypatch.setattr("carrykm.llm.gram_costs.COMMON", most)
        found = perplexities()
        assert [key for key, _ in found] == [key for key, _ in wanted]
        assert [value for _, value in found] == pytest.approx([value for _, value in wanted])


def test_memory_of_counts_does_not_follow_the_texts():
    """Counting holds the different runs, not the texts or their blocks."""
    chance = random.Random(2)
    words = ["".join(chance.choice("abcdefgh") for _ in range(5)) for _ in range(300)]

    def peak(batches):
        texts = (pa.RecordBatch.from_pydict({"lang": [str(k % 4)] * 100, "text": [" ".join(chance.choices(words, k=1500))] * 100, "fold": [k % 2] * 100}) for k in range(batches))
        tracemalloc.start()
        total = sum(sum(batch.column("n0").to_pylist() + batch.column("n1").to_pylist()) for batch in count_runs(texts))
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert total == batches * 100 * (1500 * 6 - 1)
        return used

    assert peak(32) < 1.2 * peak(8)
