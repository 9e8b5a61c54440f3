"""Fingerprints equal a plain definition, and components equal those of comparing all pairs."""

import random
import re

import numpy as np
import xxhash

from rowforge.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def _expected_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _expected_components(prints):
    """Smallest id reachable, by comparing all pairs."""
    smallest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    return smallest


def test_documents_equal_comparing_all_pairs(spark):
    chance = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [chance.choice(words) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "É é x\x0by z", "漢字 🙂 a b", " ".join(base), " ".join(base).upper()]
    for _ in range(40):  # near copies at all distances
        copy = list(base)
        for _ in range(chance.randrange(1, 12)):
            copy[chance.randrange(len(copy))] = chance.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(chance.choices(words, k=50)) for _ in range(20)]
    rows = [(i * 7 % 101, text, "x", 1) for i, text in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame([*rows, (None, "one", "x", 1)], SCHEMA)).collect()
    prints = {i: _expected_fingerprint(text) for i, text, *_ in rows}
    expected = _expected_components(prints)
    assert len(got) == len(rows) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert len(set(expected.values())) < len(set(prints.values()))  # there are links between different fingerprints


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(str(i % 97) for i in range(1000))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "HASHED", 64)
    assert simhash.fingerprint(text.encode()) == whole == _expected_fingerprint(text).to_bytes(8, "big")


def test_long_lists_are_split_without_losing_links(spark, monkeypatch):
    """Fingerprints around one centre share all index entries, so every list is too long."""
    chance = random.Random(3)
    centre, values = chance.getrandbits(64), set()
    while len(values) < 150:
        value = centre
        for _ in range(chance.randrange(9)):
            value ^= 1 << chance.randrange(64)
        values.add(value)
    signed = lambda v: int(np.uint64(v).astype(np.int64))
    frame = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")

    def connected():
        links = simhash.linked_fingerprints(frame).collect()
        assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 3 for r in links)
        label = {signed(v): signed(v) for v in values}
        while moved := [r for r in links if label[r.a] != label[r.b]]:
            for r in moved:
                label[r.a] = label[r.b] = min(label[r.a], label[r.b])
        return label, len(links)

    expected = _expected_components({signed(v): v for v in values})
    groups = lambda label: {frozenset(k for k in label if label[k] == v) for v in label.values()}
    short, links = connected()
    assert groups(short) == groups(expected) and links < 8 * len(values)
    monkeypatch.setattr(simhash, "LISTED", 4)
    assert groups(connected()[0]) == groups(expected)


def test_empty_table(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(frame).collect() == []
