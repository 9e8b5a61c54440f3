"""Quality and language: odd rows have defined results, and unseen labelled documents are judged well."""

import random

from rowforge.llm import language, quality

ODD = [(1, None, "en", 0), (2, "", "en", 0), (3, "12 34 %%", None, 0), (4, "The house and the garden", "en", 0),
       (4, "The house and the garden", "en", 0), (None, "Das Haus und der Garten", "de", 0), (5, "word " * 50_000, "en", 0)]
COLUMNS = "doc_id long, text string, lang string, score int"


def test_odd_rows(spark):
    frame = spark.createDataFrame(ODD, COLUMNS)
    model = language.train(frame)
    names = {r.doc_id: r.lang_pred for r in language.identify(frame, model).collect()}
    assert names == {1: "und", 2: "und", 3: "und", 4: "en", None: "de", 5: "en"}
    kept = language.keep_identified(frame, model)
    assert kept.columns == frame.columns and not {1, 2, 3} & {r.doc_id for r in kept.collect()}
    labels = spark.createDataFrame([(4, 1), (4, 0), (5, 0), (None, 1), (1, None)], "doc_id long, quality int")
    scored = quality.score_documents(frame, quality.train(frame, labels)).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in quality.score_documents(frame, None).collect()} == {0.5}
    none = frame.limit(0)
    assert language.train(none) is None and quality.train(none, labels) is None
    assert language.identify(none, model).count() == 0 and quality.keep_good(none, None).count() == 0


def test_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).join(documents, "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = quality.document_quality(spark, sf001).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in found) > 0.93 * len(found)


def test_unseen_languages_are_not_accepted(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(documents.filter("doc_id % 4 != 0"))
    chance, texts = random.Random(1), []
    # Made up for the test: words of random letters and syllables of languages that training doesn't hold.
    for parts in ("абвгдежзиклмнопрстуфхцчшыьэюя", "αβγδεζηθικλμνξοπρστυφχψω", [chr(c) for c in range(0x4E00, 0x5E00)],
                  "szcz rzy ło wie dzą się ów prze ństw kję hyy äät kkö uu nyt ssä ğı lar müş yor".split()):
        for size in (12, 100, 1_000, 10_000):
            texts.append(" ".join("".join(chance.choices(parts, k=chance.randint(2, 6))) for _ in range(size)))
    foreign = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in language.identify(foreign, model).collect() if r.accepted] == []
    known = documents.filter("doc_id % 4 = 0 and lang is not null and text rlike '[a-z]'")
    for text in ("text", "substring(text, 1, 40)"):
        found = language.identify(known.selectExpr("doc_id", f"{text} as text"), model).collect()
        assert sum(r.accepted for r in found) >= 0.99 * len(found) > 0
