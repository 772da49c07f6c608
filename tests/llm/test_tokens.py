"""Encoding and packing against the tokenizers library and exact round trips."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from carrykm.llm.bpe import MergeReplay, decode_documents, encode_documents
from carrykm.llm.packing import fill_windows, pack_documents
from carrykm.llm.ranks import Encoder, load_ranks


def reference_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_merge_replay_equals_one_word_at_a_time(rank_file):
    chance = random.Random(1)
    words = ["".join(chance.choice("aabé t'1\n*") for _ in range(chance.randint(1, 40))) for _ in range(500)] + ["a" * 999]
    encoder = Encoder(rank_file)
    replay = MergeReplay(load_ranks(rank_file))
    for word, ids in zip(words, replay.encode([word.encode() for word in words])):
        assert np.frombuffer(ids, "<u4").tolist() == replay.one_by_one(word.encode())
    assert encoder.encode("a b") == np.array(reference_ids("a b"), "<u4").tobytes()


def test_encode_and_decode(odd_docs, rank_file):
    rows = decode_documents(encode_documents(odd_docs, rank_file), rank_file).collect()
    texts = sorted((row.text or "").encode() for row in odd_docs.collect())
    assert sorted(bytes(row.decoded) for row in rows) == texts
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == reference_ids(bytes(row.decoded).decode())


def test_windows_are_full_but_the_last():
    chance = random.Random(2)
    pieces = [(i, 0, chance.randint(1, 64)) for i in range(200)]
    windows, rest = fill_windows(pieces, (64, 32, 16))
    assert all(sum(length for _, _, length in window) == size for size, window in windows)
    assert sum(size for size, _ in windows) + sum(length for _, _, length in rest) == sum(length for _, _, length in pieces)


def test_packing_keeps_every_token_once(odd_docs, rank_file):
    for round_tokens in (1 << 22, 50):
        pieces = pack_documents(odd_docs, rank_file, tiers=(64, 32), round_tokens=round_tokens).toPandas()
        texts = {row.doc_id: row.text for row in odd_docs.collect()}
        for doc_id, own in pieces[pieces.doc_id.isin([1, 3, 4, 5, 6, 7])].groupby("doc_id"):
            own = own.sort_values("start")
            assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
            assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*reference_ids(texts[doc_id]), 0]
        for _, own in pieces.groupby("sequence_id"):
            own = own.sort_values("offset")
            assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= own.window_tokens.iloc[0]
        assert pieces[pieces.doc_id == 2].doc_tokens.count() >= 2


def test_empty_tables(odd_docs, rank_file):
    none = odd_docs.limit(0)
    assert pack_documents(none, rank_file).count() == 0
    assert encode_documents(none, rank_file).count() == 0


def test_merge_replay_memory():
    import tracemalloc

    replay = MergeReplay({**{bytes([i]): i for i in range(256)}, b"ab": 256, b"cd": 257})
    words = [b"abcdefgh"] * 50_000
    tracemalloc.start()
    found = replay.encode(words)
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(found)) == 1 and used < 48 * 8 * len(words)
