"""Components equal those of a brute-force comparison of all pairs."""

import random
import re

import pytest

from rowforge.llm import similar
from rowforge.llm.similar import components, document_components, keep_one_of_each, near_duplicates

WORD = re.compile("[^\x20\x09-\x0d]+")


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = [(i, _shingles(text)) for i, text in rows if i is not None]
    holders = {}
    for place, (_, own) in enumerate(sets):
        for shingle in own:
            holders.setdefault(shingle, []).append(place)
    parent = list(range(len(sets)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for place, (_, own) in enumerate(sets):
        overlaps = {}
        for shingle in own:
            for other in holders[shingle]:
                if other < place:
                    overlaps[other] = overlaps.get(other, 0) + 1
        for other, overlap in overlaps.items():
            if 100 * overlap >= 80 * (len(own) + len(sets[other][1]) - overlap):
                parent[root(place)] = root(other)
    smallest = {}
    for place, (i, _) in enumerate(sets):
        smallest[root(place)] = min(i, smallest.get(root(place), i))
    return sorted((i, len(own), smallest[root(place)]) for place, (i, own) in enumerate(sets))


def _result(frame):
    return sorted(tuple(r) for r in frame.filter("doc_id is not null").select("doc_id", "n_shingles", "component_id").collect())


def _made_up_rows():
    chance = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows, passage = [], " ".join(chance.choices(words, k=30))
    for base in range(12):
        text = chance.choices(words, k=chance.choice([3, 6, 20, 60, 150]))
        for _ in range(chance.choice([1, 2, 40])):
            copy = list(text)
            for _ in range(chance.randint(0, 6)):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            rows.append((len(rows) * 7 % 1009, " ".join(copy) + (f"\n{passage}" if base % 3 == 0 else "")))
    return rows


@pytest.mark.parametrize("broadcast_bytes", [similar.BROADCAST_BYTES, 0])
def test_groups_of_near_copies(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(similar, "BROADCAST_BYTES", broadcast_bytes)
    rows = _made_up_rows()
    rows += [(2000, None), (2001, ""), (2002, " \t"), (2003, "One"), (2004, "one"), (2005, "a b c d e"), (2006, "A B\nC d  e"),
             (2007, rows[0][1]), (2007, rows[0][1]), (None, rows[0][1]), (2008, "long text " * 20000)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int")
    assert _result(near_duplicates(frame)) == _expected(rows)
    kept = keep_one_of_each(frame)
    assert kept.columns == frame.columns
    wanted = {i for i, _, component in _expected(rows) if i == component}
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == sorted(wanted)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(frame).count() == 0 and keep_one_of_each(frame).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(90, 90), (100, 90)}


def test_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert _result(document_components(spark, sf001)) == _expected(rows)
