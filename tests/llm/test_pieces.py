"""Piece ids equal those of the library, and decoding gives the text back."""

import os
import random

import sentencepiece

from rowforge.llm.pieces import PieceCoder, decode, document_pieces, encode, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_random_texts_against_the_library():
    library, coder = sentencepiece.SentencePieceProcessor(model_file=MODEL), PieceCoder.load(MODEL)
    chance = random.Random(1)
    signs = "aaaeeeinnorstth   .,'\n\tABC019éüß漢🙂▁<>/_-"
    texts = ["".join(chance.choice(signs) for _ in range(chance.randint(0, 60))) for _ in range(4000)]
    texts += ["international understanding", "<s> </s> <0x0A>", "a" * 300, " ", "hello  world   ", "mississippi" * 9]
    for text, ids in zip(texts, encode_texts(texts, coder, {})):
        assert ids.tolist() == library.encode(text), repr(text)
        assert coder.decode(ids.tolist()) == text.replace("▁", " ")


def test_odd_rows(spark):
    coder = PieceCoder.load(MODEL)
    rows = [(1, None, 0), (2, "", 0), (3, "same text", 0), (3, "same text", 0), (None, "x", 0), (4, "word\r\n " * 20000, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int")
    encoded = encode(frame, coder).cache()
    got = encoded.collect()
    assert len(got) == len(rows) and all(r.restored for r in got)
    assert {r.doc_id: r.piece_ids for r in got}[1] is None and {r.doc_id: r.piece_ids for r in got}[2] == []
    assert sorted((r.doc_id or 0, r.text or "") for r in decode(encoded, coder).collect()) == sorted((r[0] or 0, r[1] or "") for r in rows)
    assert encode(frame.limit(0), coder).count() == 0


def test_documents(spark, sf001):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in document_pieces(spark, sf001).collect():
        assert row.restored and row.piece_ids == library.encode(texts[row.doc_id])
