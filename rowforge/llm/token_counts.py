"""Token counts of whole texts without building token ids.

A SentencePiece model never joins characters across the border between a word and the spaces that follow
it, so a text's count is the sum over its pre-tokens (a run of spaces with the word after it).  Each task
counts the pieces of every distinct pre-token once, keeps the counts in a bounded table, and joins them to
the pre-token frequencies of its documents.  New pre-tokens go to the model for a group of documents at a
time, because each call costs much more than a pre-token.

NULL and empty texts have no bytes and no tokens.  Other columns of the input are ignored; repeated rows
give repeated results.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN_LIMIT = 4096
KNOWN_PRETOKENS = 1_000_000  # per task; the table starts afresh when it is full
LONG_PRETOKEN = 100  # longer ones are counted each time instead of being kept
GROUP_CHARACTERS = 300_000  # of documents whose pre-tokens are counted together

_PRETOKEN = re.compile(" +[^ ]*")


def load_model(model_path: str) -> bytes:
    """The serialized model, checked to have no piece that joins a word to the next one."""
    import sentencepiece

    with open(model_path, "rb") as file:
        model = file.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any("▁" in processor.id_to_piece(i).lstrip("▁") for i in range(processor.vocab_size())):
        raise ValueError(f"{model_path} has pieces that span words, so words can't be counted alone")
    return model


def grouped(texts: Iterable[str | None], characters: int = GROUP_CHARACTERS) -> Iterator[list[str | None]]:
    """``texts`` in order, in lists that end as soon as they hold ``characters``."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_group(texts: list[str | None], processor, known: dict[str, int]) -> list[int]:
    """The number of tokens of each text.  ``known`` has the tokens of pre-tokens met before; new ones are added."""
    # The model reads its own space mark like a space, and puts one in front of every text.
    frequencies = [Counter(_PRETOKEN.findall(" " + text.replace("▁", " "))) if text else {} for text in texts]
    used = set().union(*frequencies)
    new = list(used.difference(known))
    if new:
        if len(known) + len(new) > KNOWN_PRETOKENS:
            known.clear()
            new = list(used)
        known.update(zip(new, map(len, processor.encode([token[1:] for token in new], num_threads=1))))
        # A lone space: the model adds no mark to an empty text, but here the mark is a token.
        known[" "] = 1
    counts = [sum(known[token] * times for token, times in found.items()) for found in frequencies]
    for token in new:
        if len(token) > LONG_PRETOKEN:
            del known[token]
    return counts


def count_tokens(documents: DataFrame, model_path: str, id_column: str = "doc_id",
                 text_column: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``)."""
    model = load_model(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        known: dict[str, int] = {}
        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            counts = [tokens for group in grouped(texts) for tokens in count_group(group, processor, known)]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                  names=["id", "n_bytes", "n_tokens"])

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 32,000-piece model."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), f"{folder}/piece_bpe_32k.model")
