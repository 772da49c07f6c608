"""Language, quality, secrets and quotations."""

import random
import re

from pyspark.sql import functions as F

from carrykm.llm.language_id import identify_languages
from carrykm.llm.quality_rules import judge_documents, keep_good_documents, text_counts
from carrykm.llm.quotations import link_quotations
from carrykm.llm.secret_scan import RULES, SecretFinder, compile_rules, find_secrets, redact_secrets


def test_languages_on_held_out_texts(spark, small, odd_docs):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = identify_languages(docs, docs.filter("doc_id % 5 != 0")).join(docs.select("doc_id", "lang"), "doc_id").filter("doc_id % 5 = 0 AND lang IS NOT NULL")
    assert found.filter("lang = lang_pred").count() >= 0.9 * found.count()
    odd = {row.doc_id: row for row in identify_languages(odd_docs, odd_docs).collect()}
    assert odd[3].lang_pred == odd[4].lang_pred == "und" and odd[1].lang_pred == "en"
    assert {row.lang_pred for row in identify_languages(odd_docs, odd_docs.limit(0)).collect()} == {"und"}


def made_up_text(chance, parts, words=60):
    """Invented words of three parts each."""
    return " ".join("".join(chance.choice(parts) for _ in range(3)) for _ in range(words))


FIRST, SECOND, RARE = ["ba", "de", "ki", "mo"], ["ab", "ed", "ik", "om"], [chr(0x430 + k) for k in range(30)]


def test_rare_and_unknown_languages(spark):
    chance = random.Random(3)
    labelled = [("aa", made_up_text(chance, FIRST)) for _ in range(300)] + [("bb", made_up_text(chance, SECOND)) for _ in range(300)] + [("cc", made_up_text(chance, RARE, 300))] * 2
    texts = [made_up_text(chance, FIRST) for _ in range(50)] + [made_up_text(chance, RARE)] + [made_up_text(chance, "qwxzjvhp") for _ in range(50)]
    found = identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(labelled, "lang string, text string"))
    rows = {row.doc_id: row for row in found.collect()}
    assert all(rows[k].lang_pred == "aa" and rows[k].accepted for k in range(50))
    assert rows[50].lang_pred == "cc"
    assert not any(rows[k].accepted for k in range(51, 101))


def test_quality_by_own_language(spark):
    chance = random.Random(4)
    table = [part + "|" for part in FIRST]
    texts = [("aa", made_up_text(chance, FIRST)) for _ in range(300)] + [("bb", made_up_text(chance, SECOND)) for _ in range(300)]
    texts += [(None, made_up_text(chance, FIRST)) for _ in range(20)] + [("cc", made_up_text(chance, RARE, 300)) for _ in range(4)]
    texts += [("dd", made_up_text(chance, table)) for _ in range(20)]
    texts += [("aa", made_up_text(chance, FIRST, 30) + " " + made_up_text(chance, SECOND, 30))]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(texts)], "doc_id long, lang string, text string")
    assert [row.doc_id for row in judge_documents(docs).filter("NOT kept").collect()] == [len(texts) - 1]


def test_text_counts():
    data = "a b c d\na b c d\n \n \nx $% é".encode()
    assert text_counts(data) == (11, 12, 2, 1, 8)
    assert text_counts(b"") == (0, 0, 0, 0, 0)


def test_quality_keeps_labelled_good_texts(spark, small, odd_docs):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    judged = judge_documents(docs)
    good = judged.join(spark.read.parquet(f"{small}/labels.parquet"), "doc_id").filter("quality = 1 AND NOT base_failed")
    assert good.filter("kept").count() >= 0.97 * good.count()
    kept = {row.doc_id for row in keep_good_documents(docs).collect()}
    assert kept == {row.doc_id for row in judged.filter("kept").collect()}
    assert judge_documents(odd_docs).filter("kept").count() == 0 and keep_good_documents(odd_docs.limit(0)).count() == 0


def test_secrets_equal_regular_expressions(spark, odd_docs):
    # Made-up credentials and fragments of them.
    parts = ["password", "Token", "api_key", "secret", "AKIA", "=", " ", ":", '"', "abcdef0123456789", "ABCDEFGH12345678", "xyz", "ghp_", "é", "a"]
    finder, chance = SecretFinder(RULES, compile_rules(RULES)), random.Random(2)
    for _ in range(2000):
        data = "".join(chance.choice(parts) for _ in range(chance.randint(0, 14))).encode()
        expected = sorted((m.start(), k, m.end()) for k, rule in enumerate(RULES) for m in re.finditer(rule.pattern.encode(), data, re.I if rule.any_case else 0) if len(m.group(rule.group)) >= rule.least)
        assert finder.spans(data) == expected
    docs = spark.createDataFrame([(1, 'é password="abcdefgh12345" end')], "doc_id long, text string")
    assert [tuple(span) for span in find_secrets(docs).first().spans] == [("assign", 2, 25)]
    assert redact_secrets(docs).first().text == 'é [assign]" end'
    assert find_secrets(odd_docs).filter(F.size("spans") > 0).count() == 0


def test_quotations_make_threads(spark):
    # Made-up messages.
    rows = [
        (1, 0, "a", "Hello there.\nHow are you?"), (1, 1, "b", "> how are you\nFine."), (1, 2, "a", ">> How are you?\n> Fine.\nGood!"),
        (1, 3, "b", "> Hello there.\nHi."), (1, 3, "b", "> Hello there.\nHi."), (2, 0, None, None), (None, 1, "a", "> Fine.\nx"),
    ]
    found = {(row.conv_id, row.turn): row for row in link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [(found[1, turn].reply_to, found[1, turn].thread, found[1, turn].position) for turn in range(4)] == [(None, 0, 0), (0, 0, 1), (1, 0, 2), (0, 0, 1)]
    assert found[1, 2].content == "Good!" and found[1, 2].quote_levels == 2 and found[2, 0].content == "" and len(found) == 6


def test_nested_and_repeated_quotations(spark):
    # Made-up messages.
    rows = [
        (1, 0, "Is it done?"), (1, 1, "> Is it done?\nYes."), (1, 2, "> > Is it done?\n"), (1, 3, "And the other?"), (1, 4, "Yes."), (1, 5000, "> Yes.\nGood."),
        (2, 0, "Who is there?"), (2, 1, ">> Who is there?\nMe."), (3, 0, "x"), (3, 1, "> > y"),
    ]
    found = link_quotations(spark.createDataFrame([(conv, turn, "a", text) for conv, turn, text in rows], "conv_id long, turn long, role string, text string"))
    assert {(row.conv_id, row.turn): row.reply_to for row in found.collect()} == {
        (1, 0): None, (1, 1): 0, (1, 2): 1, (1, 3): None, (1, 4): None, (1, 5000): 4, (2, 0): None, (2, 1): 0, (3, 0): None, (3, 1): None,
    }
