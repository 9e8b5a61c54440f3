"""Runs and collapsed texts equal those of trying every period at every place."""

import hashlib
import random
import re

import numpy as np

from rowforge.llm import repetition


def _expected_runs(words, least=12):
    runs = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, 2 * period) and not any(
                    all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period)):
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_lyndon_words_equal_their_definition():
    chance = random.Random(1)
    for _ in range(300):
        word = [chance.randrange(3) for _ in range(chance.randrange(14))]
        is_lyndon = lambda w: all(w < w[i:] for i in range(1, len(w)))
        expected = [max(n for n in range(1, len(word) - i + 1) if is_lyndon(word[i:i + n])) for i in range(len(word))]
        assert repetition.lyndon_lengths(word).tolist() == expected


def test_runs_of_random_sequences():
    chance = random.Random(2)
    for _ in range(400):
        symbols = [chance.randrange(chance.choice([1, 2, 3])) for _ in range(chance.randrange(1, 60))]
        expected = _expected_runs(symbols, 2)
        assert [tuple(r) for r in repetition.runs_of(np.array(symbols), 2).tolist()] == expected


def test_documents_equal_trying_every_period(spark):
    chance = random.Random(3)
    texts = [None, "", " \n\t", "a " * 11, "a " * 12, "A a " * 6, "a b c d e f " * 2, "é\x0bb c " * 9, "x " * 5000,
             "漢 字 🙂 " * 7 + "end", " ".join(map(str, range(1500)))]
    for _ in range(60):  # prose with periodic passages, some of them one after another or nested
        words = []
        for _ in range(chance.randrange(1, 5)):
            words += [f"w{chance.randrange(400)}" for _ in range(chance.randrange(30))]
            root = [f"w{chance.randrange(3)}" for _ in range(chance.randrange(1, 9))]
            words += (root * 9)[:chance.randrange(9 * len(root))]
        texts.append("  ".join(words))
    rows = [(i, text, "n/a", 0) for i, text in enumerate(texts)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")
    found = repetition.find_runs(frame)
    got, digests = found.collect(), {r.doc_id: r for r in repetition.summarize(found).collect()}
    assert len(got) == len(rows)
    for row in got:
        words = re.findall("[^\x20\x09-\x0d]+", texts[row.doc_id] or "")
        expected = _expected_runs(words)
        assert [tuple(r) for r in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert row.collapsed == kept
        digest = digests[row.doc_id]
        assert digest.n_runs == len(expected)
        top = min(expected, key=lambda r: (-r[1], r[0], r[2]), default=None)
        milli = top and 1000 * top[1] // top[2]
        assert (digest.start, digest.length, digest.period, digest.exponent_milli) == (*(top or [None] * 3), milli)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in expected)
        assert digest.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert repetition.summarize(repetition.find_runs(frame)).collect() == []
