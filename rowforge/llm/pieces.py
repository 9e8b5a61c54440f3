"""SentencePiece encoding and decoding of whole texts, one trie walk for all distinct words of a batch.

A piece never joins a word to the next one, nor letters to other signs, so every distinct marked word (its
leading spaces included) is encoded once per batch and the texts are put together from the results.  The distinct words are sorted,
which is the depth-first order of their trie, and the forward pass of the dynamic program keeps one state
per character: words with a common prefix share its states.

The model merges pairs of neighbouring pieces by rank, and such an encoding isn't the best sum of piece
scores.  The forward state of a prefix is therefore the last piece of that prefix's encoding.  It is the one
piece ending there that stays apart from the state before it; :meth:`PieceCoder.apart` decides that by
replaying the merges on both sides of the border.  The ids equal those of the library.

Characters outside the vocabulary become one piece per UTF-8 byte.  The model writes its space mark for
spaces and reads the mark itself as a space, so a decoded text has spaces where the mark stood.

NULL texts have NULL ids; empty texts have none.  Repeated rows give repeated results.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.wordhash import slices, text_bytes

MARK = "▁"
KNOWN_WORDS = 50_000  # per task; when there are more, only those of the texts at hand are kept
KNOWN_BORDERS = 200_000  # between pieces, per task; forgotten when there are more
TOGETHER = 1 << 22  # bytes of the texts encoded together: the more distinct words, the more prefixes they share
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORD = re.compile(f"{MARK}*(?:[{_LETTERS}]+|[^{MARK}{_LETTERS}]+)|{MARK}+")


class _Sizes(dict):
    """By its last three characters: how long the pieces are that a text can end in, the longest first."""

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        self._longer: dict[str, set[int]] = {}
        for piece in pieces:
            if len(piece) > 2:
                self._longer.setdefault(piece[-3:], set()).add(len(piece))
        self._pairs = {piece for piece in pieces if len(piece) == 2}

    def __missing__(self, end: str) -> tuple[int, ...]:
        sizes = (*sorted(self._longer.get(end, ()), reverse=True), *((2,) if end[-2:] in self._pairs else ()), 1)
        if len(self) < KNOWN_BORDERS:
            self[end] = sizes
        return sizes


class PieceCoder:
    """Encodes and decodes with the pieces and ranks of a SentencePiece BPE model."""

    def __init__(self, pieces: list[str], ranks: list[float], byte_ids: list[int]):
        """``ranks`` is NaN for pieces that no text can have (control signs and bytes)."""
        self.byte_ids = byte_ids
        self.ids = {piece: i for i, (piece, rank) in enumerate(zip(pieces, ranks)) if rank == rank}
        self.rank = {piece: ranks[i] for piece, i in self.ids.items()}
        if any(_WORD.fullmatch(piece) is None for piece in self.ids):
            raise ValueError("the model has pieces that span words, so words can't be encoded alone")
        self.sizes = _Sizes(self.ids)
        self.bytes = [piece.encode() for piece in pieces]
        for value, i in enumerate(byte_ids):
            self.bytes[i] = bytes([value])
        self._merges: dict[str, list[tuple[float, str, str]]] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    @classmethod
    def load(cls, model_path: str) -> PieceCoder:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = range(model.vocab_size())
        usable = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in size]
        return cls([model.id_to_piece(i) for i in size],
                   [-model.get_score(i) if use else float("nan") for i, use in zip(size, usable)],
                   [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])

    def merges(self, piece: str) -> list[tuple[float, str, str]]:
        """How the piece is built from characters: per merge its rank, then the first and last part after it."""
        if piece not in self._merges:
            parts, steps = list(piece), []
            while len(parts) > 1:
                rank, place = min((self.rank.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == float("inf"):
                    break
                parts[place:place + 2] = [parts[place] + parts[place + 1]]
                steps.append((rank, parts[0], parts[-1]))
            self._merges[piece] = steps
        return self._merges[piece]

    def apart(self, left: str, right: str) -> bool:
        """Whether no merge crosses the border when ``left + right`` is encoded."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= KNOWN_BORDERS:
                self._apart.clear()
            known = self._apart[sys.intern(left), sys.intern(right)] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        never, rank = float("inf"), self.rank.get
        lefts, rights = iter(self.merges(left)), iter(self.merges(right))
        end, start = left[-1], right[0]
        left_rank, _, next_end = next(lefts, (never, "", ""))
        right_rank, next_start, _ = next(rights, (never, "", ""))
        while True:
            across = rank(end + start, never)
            if across < left_rank and across <= right_rank:  # of equal ranks, the leftmost merges first
                return False
            if left_rank == right_rank == never:
                return True
            if left_rank <= right_rank:
                end = next_end
                left_rank, _, next_end = next(lefts, (never, "", ""))
            else:
                start = next_start
                right_rank, next_start, _ = next(rights, (never, "", ""))

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of every distinct word as 32-bit numbers, walking their trie depth first."""
        ids, apart, sizes, known, found = self.ids, self.apart, self.sizes, self._apart, {}
        before, states = "", [""]  # states[i]: the last piece of the encoding of the first i characters
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for size in sizes[word[end - 3 if end > 3 else 0:end]]:
                    start = end - size
                    if start < 0:
                        continue
                    piece = word[start:end]
                    if size == 1 or piece in ids:
                        if not start or known.get((states[start], piece)) or apart(states[start], piece):
                            states.append(piece)
                            break
            pieces, end = [], len(word)
            while end:
                piece = states[end]
                end -= len(piece)
                if piece in ids:
                    pieces.append(ids[piece])
                else:
                    pieces += [self.byte_ids[value] for value in reversed(piece.encode())]
            found[word] = array("i", pieces[::-1]).tobytes()
            before = word
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, without the space that stands in front of every encoded text."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:]


def _marked(text: str) -> str:
    return MARK + text.replace(" ", MARK) if text else ""


def encode_texts(texts: list[str | None], coder: PieceCoder, known: dict[str, bytes]) -> list[np.ndarray | None]:
    """The ids of every text.  ``known`` holds encoded words and is extended."""
    split = [None if text is None else _WORD.findall(_marked(text)) for text in texts]
    distinct = set().union(*filter(None, split))
    if len(known) > KNOWN_WORDS:
        recent = {word: known[word] for word in distinct if word in known}
        known.clear()
        known.update(recent)
    known.update(coder.encode_words(distinct.difference(known)))
    return [None if words is None else np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.int32)
            for words in split]


def encode(documents: DataFrame, coder: PieceCoder, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``piece_ids``, ``n_pieces`` and ``restored``, whether decoding gives the text back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            for start, end in slices(text_bytes(batch.column(1))[1], TOGETHER):
                part = batch.slice(start, end - start)
                texts = part.column(1).to_pylist()
                encoded = encode_texts(texts, coder, known)
                restored = [ids is None or coder.decode(ids.tolist()) == text.replace(MARK, " ")
                            for text, ids in zip(texts, encoded)]
                yield pa.record_batch([part.column(0), pa.array(encoded, pa.list_(pa.int32())), pa.array(restored)],
                                      names=["id", "piece_ids", "restored"])

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return (rows.mapInArrow(run, f"id {kind}, piece_ids array<int>, restored boolean")
            .select(F.col("id").alias(id_column), "piece_ids",
                    F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"), "restored"))


def decode(encoded: DataFrame, coder: PieceCoder, id_column: str = "doc_id") -> DataFrame:
    """The texts of ``piece_ids``: id and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else coder.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return (encoded.select(F.col(id_column).alias("id"), "piece_ids").mapInArrow(run, f"id {kind}, text string")
            .withColumnRenamed("id", id_column))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as piece ids of the 32,000-piece model."""
    coder = PieceCoder.load(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), coder)
