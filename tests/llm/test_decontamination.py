"""Copies of benchmark items are found, with new numbers and names too; other texts are left alone."""

import re

from rowforge.llm.decontamination import benchmark_leaks, find_items, keep_clean

ITEM = ("A baker sells 12 rolls to Anna and 30 rolls to Peter every morning. How many rolls does the baker sell in 7 days "
        "if Anna is ill on one of them?")


def test_new_values_must_be_consistent(spark):
    documents = [
        (1, "Something else first. " + ITEM + " And more behind it."),
        (2, ITEM.replace("12", "45").replace("Anna", "Maria").replace("7", "9")),
        (3, ITEM.replace("Anna is", "Oscar is").replace("Anna and", "Maria and")),  # 18 words in a row are the item's
        (4, "A baker sells bread. How many rolls does he like?"), (5, None), (6, ""), (None, ITEM),
        (7, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20"), (8, "word " * 100_000 + ITEM.upper().lower()), (9, ITEM), (9, ITEM),
        (10, ITEM.replace("12", "45") + " " + ITEM.replace("12", "50") + " " + ITEM.replace("Anna", "Maria")),  # three copies
        (11, ITEM.replace("every morning", "in the early morning")),
        (12, ITEM.upper()), (13, ITEM.upper().replace("12", "45")),
    ]
    items = [(0, ITEM), (1, None), (2, "short one"), (3, "11 12 13 14 15 16 17 18 19 20 21 22 23 24 25"), (None, ITEM)]
    documents = spark.createDataFrame([(*r, 0) for r in documents], "doc_id long, text string, covered int")
    items = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, run string")
    found = {(r.doc_id, r.item_id): r.new_values for r in find_items(documents, items, block_runs=10).collect()}
    assert found == {(1, 0): 0, (2, 0): 3, (3, 0): 0, (8, 0): 0, (9, 0): 0, (10, 0): 1, (11, 0): 0, (12, 0): 0, (13, 0): 1}
    clean = keep_clean(documents, items)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {4, 5, 6, 7}
    assert find_items(documents.limit(0), items).count() == 0 and find_items(documents, items.limit(0)).count() == 0


def test_values_changed_in_one_place_only(spark):
    item = "If 5 pens cost as much as 5 books and a box of ink, how much do all of them cost together when 5 pupils buy one each?"
    first, second, third = (f"{n} {word}" for n, word in ((5, "pens"), (5, "books"), (5, "pupils")))
    documents = [
        (1, item.replace(first, "6 pens")),  # the rest is the item word for word
        (2, item.replace(first, "6 pens").replace(second, "7 books").replace("how much", "what").replace(third, "8 pupils")),
        (3, item.replace("5", "6")),
    ]
    found = find_items(spark.createDataFrame(documents, "doc_id long, text string"),
                       spark.createDataFrame([(0, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.new_values for r in found} == {1: 0, 3: 1}


def test_new_values_of_more_words(spark):
    longer = ITEM.replace("Anna", "Mary Ann").replace("Peter", "Peter Lee").replace("7", "10.5").replace("30", "1,200")
    documents = [(1, longer), (2, longer.replace("Mary Ann is", "Eve Adams is").replace("12", "1.5") + " " + longer)]
    found = find_items(spark.createDataFrame(documents, "doc_id long, text string"),
                       spark.createDataFrame([(0, ITEM)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.covered, r.item_words, r.new_values) for r in found} == {1: (32, 32, 4), 2: (32, 32, 4)}


def test_short_items(spark):
    items = [(0, "Who wrote Faust?"), (1, "What is 12 times 12?"), (2, "!")]
    documents = [(1, "Asked who wrote Faust, and again: WHO WROTE FAUST, all were silent."), (2, "Who wrote it? Faust."),
                 (3, "what is 12 times 12"), (4, "What is 12 times 13?"), (5, "Who wrote"), (6, "Faust?")]
    found = find_items(spark.createDataFrame(documents, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, 0, 3, 3, 0), (3, 1, 5, 5, 0)}


def test_case_of_all_letters(spark):
    item = "Où est né l'écrivain Émile Zola, et à quel âge a-t-il publié son premier roman à Paris? Weiß er die Größe?"
    documents = spark.createDataFrame([(1, item.upper()), (2, item.lower()), (3, item.replace("Émile Zola", "Édith Piaf"))],
                                      "doc_id long, text string")
    found = find_items(documents, spark.createDataFrame([(0, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.covered == r.item_words for r in found} == {1: True, 2: True, 3: True}


def test_documents(spark, sf001):
    words = lambda text: " ".join(re.findall(r"[^\W_]+", text or "")).lower()
    items = {r.item_id: words(r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    texts = {r.doc_id: words(r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    whole = {(d, i) for d, text in texts.items() for i, item in items.items() if item in text}
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, sf001).collect()}
    assert whole and whole <= found and len(found) <= 1.2 * len(whole)


def test_names_that_open_sentences(spark):
    item = "Anna has 15 apples. Anna buys 23 more apples. Anna gives 12 apples away. How many apples does Anna have now?"
    renamed = item.replace("Anna", "Maria")
    documents = [(1, renamed), (2, item.replace("15", "4").replace("23", "5")), (3, renamed.replace("15", "4").replace("12", "6")),
                 (4, "Maria likes 15 apples. They buy 23 pears. Tom gives 12 plums away. How many of them does Eva eat now?"),
                 (None, renamed), (None, "Nothing of the kind."), (None, None)]
    documents = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert {r.doc_id for r in find_items(documents, items).collect()} == {1, 2, 3}
    assert sorted(map(str, keep_clean(documents, items).collect())) == sorted(map(str, [r for r in documents.collect() if r.doc_id == 4
                                                                              or r.doc_id is None and r.text != renamed]))
