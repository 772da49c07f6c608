"""Stages of the corpus pipeline on odd rows and planted passages."""

import random

import corpus_pipeline


def test_repeated_passages_go_and_line_breaks_stay(spark):
    chance = random.Random(8)

    def text(words):
        return " ".join(f"w{chance.randrange(10**6)}" for _ in range(words))

    passage = text(55)
    rows = [(1, f"{text(40)}\n\n{passage}\n{text(9)}\tend \n"), (2, f"{passage} {text(60)}"), (3, f" {text(50)}\n"), (4, None), (5, "")]
    docs = spark.createDataFrame([(n, words, len(words or "")) for n, words in rows], "doc_id long, text string, n_chars int")
    found = {row.doc_id: row for row in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    first, second = (dict(rows)[n] for n in (1, 2))
    assert found[1].text == first.replace(passage + "\n", "")
    assert found[2].text == second.replace(passage + " ", "") and found[2].n_chars == len(found[2].text)
    assert [found[n].text for n in (3, 4, 5)] == [dict(rows)[n] for n in (3, 4, 5)]


def test_stages_take_odd_rows_and_empty_tables(spark, odd_docs):
    for _, stage in corpus_pipeline.STAGES:
        for docs in (odd_docs, odd_docs.limit(0)):
            found = stage(spark, docs, "")
            # No odd row is long and varied enough for the rules on quality.
            assert (found.count() == 0) == (docs is not odd_docs or stage is corpus_pipeline.quality_rules)
            if stage is not corpus_pipeline.packing:
                assert found.columns == docs.columns


def test_quality_stage_keeps_no_copy_of_the_texts(spark, odd_docs):
    from pathlib import Path

    from carrykm.session import checkpoint_dir

    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.glob("text-costs-*"))
    corpus_pipeline.quality_rules(spark, odd_docs, "").collect()
    made = set(folder.glob("text-costs-*")) - before
    assert len(made) == 1 and "text" not in spark.read.parquet(str(made.pop())).columns
