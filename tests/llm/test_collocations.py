"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter

from carrykm.llm.collocations import mine_collocations


def plain_collocations(rows, least, top):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        n = sum(times for phrase, times in own.items() if len(phrase) == 1)
        often = {phrase: a for phrase, a in own.items() if a >= least and len(phrase) > 1}
        inner = {phrase[i:j] for phrase, a in often.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1) if j - i < len(phrase) and a >= own[phrase[i:j]]}
        rows = []
        for phrase, a in often.items():
            if phrase not in inner:
                score, k = min((1000 * a * n // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, n, -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def test_equals_counting_every_phrase(spark, odd_docs):
    chance = random.Random(5)
    words = ["New", "york", "city", "é", "the", "漢", "a.b", "x", "of", "Of"]
    phrases = ["in the long run", "as well as", "new york city hall", "\x00 \x7f"]
    rows = [(row.lang, row.text) for row in odd_docs.collect()]
    for k in range(600):
        parts = [chance.choice(phrases) if chance.random() < 0.3 else chance.choice(words[:4 + k % 7]) for _ in range(chance.randint(0, 40))]
        rows.append((chance.choice(["en", "en", "de", None]), "".join(part + chance.choice([" ", " ", "  ", "\t", ", ", "\n", "!"]) for part in parts)))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    wanted = plain_collocations(rows, 20, 50)
    assert len(wanted) > 100
    for settings in ({}, {"shards": 3, "slots": 64}, {"shards": 1}):
        assert sorted(map(tuple, mine_collocations(docs, least=20, top=50, **settings).collect())) == wanted


def test_words_that_are_names_of_languages(spark):
    """The word "de" in Spanish and "es" in German are counted apart."""
    rows = [("es", "parte de la casa " * 30), ("de", "es la geht, gibt es nicht " * 50)]
    found = mine_collocations(spark.createDataFrame(rows, "lang string, text string"), least=20)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 20, 2000)


def test_products_beyond_64_bits(spark):
    from carrykm.llm import collocations

    docs = spark.createDataFrame([("en", "a b " * 300)], "lang string, text string")
    row = mine_collocations(docs).filter("phrase = 'a b a b a'").first()
    assert (row.a, row.l, row.r, row.n) == (298, 300, 299, 600) and row.score == 1000 * 298 * 600 // (300 * 299)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0
