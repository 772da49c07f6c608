"""The set join against comparing all pairs of texts."""

import random

import numpy as np

from carrykm.llm.jaccard_join import Tiles, bitmap, group_similar_documents, shortened


def plain_groups(rows, percent=85, length=4):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + length]) for i in range(max(len(words) - length, 0) + 1)} if words else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and two and 100 * len(one & two) >= percent * len(one | two):
                root[max(top(i), top(j))] = min(top(i), top(j))
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(top(i), []).append(rows[i][0])
    return sorted((rows[i][0], len(sets[i]), min(groups[top(i)])) for i in range(len(rows)))


def edited(chance, words, edits):
    words = list(words)
    for _ in range(edits):
        words[chance.randrange(len(words))] = f"w{chance.randrange(9999)}"
    return words


def test_equals_comparing_all_pairs(spark):
    chance = random.Random(6)
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "é É", "É É"]
    shared = [f"s{k}" for k in range(60)]
    for size in (5, 9, 17, 40, 90, 200, 700):
        for _ in range(6):
            base = [f"w{chance.randrange(500)}" for _ in range(size)]
            texts += [" ".join(edited(chance, base, chance.randrange(0, 2 + size // 20))) for _ in range(9)]
            texts += [" ".join(base[:len(base) - cut]) for cut in (1, size // 10, size // 6)]
            texts += [" ".join(shared + base[:20]), " ".join(shared + edited(chance, base[:20], 2))]
    chain = [f"c{k}" for k in range(400)]
    texts += [" ".join(chain[k:k + 100]) for k in range(0, 300, 7)] * 2
    rows = list(enumerate(texts))
    wanted = plain_groups(rows)
    assert 100 < len({group for *_, group in wanted}) < len(rows) - 100
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for largest_tile in (4096, 7):
        assert sorted(map(tuple, group_similar_documents(docs, largest_tile=largest_tile).collect())) == wanted


def test_similar_sizes_share_a_band():
    for percent in (60, 85, 99):
        tiles = Tiles(percent)
        for size in range(1, 3000):
            most = size * 100 // percent
            assert sum(size < edge <= most for edge in tiles.edges) <= 1


def test_similar_sets_meet_and_bitmaps_allow_them():
    tiles, chance, similar = Tiles(85), np.random.default_rng(7), 0
    for _ in range(1500):
        one = np.unique(chance.integers(0, 1 << 64, int(chance.integers(5, 1500)), np.uint64))
        edits = int(chance.integers(0, len(one) // 8 + 2))
        two = np.unique(np.append(chance.permutation(one)[edits:], chance.integers(0, 1 << 64, int(chance.integers(0, edits + 1)), np.uint64)))
        both = len(np.intersect1d(one, two))
        union = len(one) + len(two) - both
        if 100 * both >= 85 * union:
            similar += 1
            assert len(np.intersect1d(tiles.keys(one), tiles.keys(two)))
            bits = [bitmap(one), bitmap(two)]
            for words in (1, min(map(len, bits))):
                apart = (shortened(bits[0], words) ^ shortened(bits[1], words)).view(np.uint64)
                assert sum(int(word).bit_count() for word in apart) <= union - both
    assert similar > 1000


def test_odd_rows(odd_docs):
    rows = group_similar_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = {row.doc_id: row.component_id for row in rows}
    assert groups[2] == 1 and groups[3] == 3 and groups[4] == 4 and groups[None] is None
    assert group_similar_documents(odd_docs.limit(0)).count() == 0
