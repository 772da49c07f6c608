"""Token alignment against a plain version that compares all token pairs."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from carrykm.llm.token_alignment import align_documents


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_alignment(texts, rank_file, piece_file):
    """(n_a, n_b, n_groups, n_links, groups, n_best, count_sum) of each text."""
    first = Tokenizer.from_file(rank_file.replace(".tiktoken", ".json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    # The byte that each character of a byte-level token stands for.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    assert set(signs) == set(ByteLevel.alphabet())

    found, corpus = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(signs[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text or ""))]
        if not text or any(b"".join(part for _, part in tokens) != whole for tokens in (a, b)):
            found.append(None)
            continue

        def ends(tokens):
            at = 0
            return [(i, at := at + len(part)) for i, part in tokens]

        a, b = ends(a), ends(b)
        links = [(i, j) for i, x in a for j, y in b if x == y]
        cuts = sorted({x for _, x in a} & {y for _, y in b})
        groups = ";".join("|".join(",".join(str(i) for i, x in tokens if start < x <= end) for tokens in (a, b)) for start, end in zip([0, *cuts], cuts))
        corpus.update(links)
        found.append((len(a), len(b), len(cuts), len(links), groups, links))
    most = {}
    for (_, b), n in corpus.items():
        most[b] = max(n, most.get(b, 0))
    return [(0, 0, 0, 0, "", 0, 0) if row is None else (*row[:-1], sum(corpus[link] == most[link[1]] for link in row[-1]), sum(corpus[link] for link in row[-1])) for row in found]


def test_equals_comparing_all_token_pairs(spark, small, odd_docs, rank_file, piece_file):
    texts = [row.text for row in odd_docs.collect()] + ["a <s> b <|endoftext|> </s>", "tab\tand\r\nlines\n\n\n", "a▁b", " ", "\x00 nul", "naïve café 東京 \U0001f600"]
    texts += [row.text[:2000] for row in spark.read.parquet(f"{small}/documents.parquet").filter("text IS NOT NULL").limit(40).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {row[0]: tuple(row)[1:] for row in align_documents(docs, rank_file, piece_file).collect()}
    assert [rows[k] for k in range(len(texts))] == plain_alignment(texts, rank_file, piece_file)


def test_odd_rows(odd_docs, rank_file, piece_file):
    assert align_documents(odd_docs, rank_file, piece_file).count() == odd_docs.count()
    assert align_documents(odd_docs.limit(0), rank_file, piece_file).count() == 0
