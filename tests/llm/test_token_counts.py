"""Token counts equal those of the library on whole texts."""

import os

import pytest
import sentencepiece

from rowforge.llm import token_counts
from rowforge.llm.token_counts import count_group, count_tokens, document_token_counts, grouped

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_odd_texts(spark, processor):
    texts = [None, "", " ", "   ", "a", " a", "a  b ", "line\nnext\r\n\tend", "<s> </s> <unk> <0x0A>", "▁a ▁ b", "é 漢字 🙂 \x00",
             "x" * 5000, "word " * 3000]
    rows = [(i, text, "extra") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, n_tokens string")
    got = count_tokens(frame, MODEL).collect()
    assert len(got) == len(rows) + 3
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(processor.encode(text)), repr(text[:20])
        assert row.n_bytes == len(text.encode())
        assert row.over_limit == (row.n_tokens > 4096)


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0


def test_whole_documents(spark, sf001, processor):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = document_token_counts(spark, sf001).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(ids) for i, ids in zip(texts, processor.encode([*texts.values()]))}


class Watched:
    """A processor that notes how many pre-tokens each call has."""

    def __init__(self, processor):
        self.processor, self.calls = processor, []

    def encode(self, texts, **options):
        self.calls.append(len(texts))
        return self.processor.encode(texts, **options)


def test_new_pretokens_of_many_texts_are_counted_in_one_call(processor):
    texts = [None, "", " "] + [f"text {i} of  many, {'x' * i}" for i in range(150)]
    expected = [len(processor.encode(text or "")) for text in texts]
    watched, known = Watched(processor), {}
    assert count_group(texts, watched, known) == expected
    assert count_group(texts[:50], watched, known) == expected[:50]
    assert len(watched.calls) == 1
    assert count_group(texts[-3:], watched, known) == expected[-3:]
    assert watched.calls[1:] == [3]  # long ones aren't kept


def test_full_table_of_pretokens_starts_afresh(processor, monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_PRETOKENS", 10)
    known = {}
    for i in range(9):
        texts = [f"a b {i} c{i} d", "a  b", None, " "]
        assert count_group(texts, processor, known) == [len(processor.encode(text or "")) for text in texts]
        assert len(known) <= 10


def test_groups_keep_order_and_every_text():
    texts = ["ab", None, "", "cdef", "g", None]
    assert list(grouped(texts, 3)) == [["ab", None, "", "cdef"], ["g", None]]
    assert list(grouped([], 3)) == []
