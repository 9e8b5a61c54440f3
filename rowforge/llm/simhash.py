"""Near-duplicate documents by SimHash: 64-bit fingerprints, compared through an inverted index of their bytes.

A bit of a fingerprint is set if it is set in more than half of the hashes of the text's three-word shingles.
Documents are linked when their fingerprints differ in at most three bits; linked documents and everything
reachable from them form a component.

1. Documents with equal fingerprints are one class; from here on only classes count.
2. Three different bits lie in three bytes at most, so five of the eight positional bytes agree, three of them
   in one half.  The index therefore lists every fingerprint under each choice of three bytes of a half: eight
   entries, and a linked pair meets under at least one of them.
3. Fingerprints under one entry are compared: pairs with fewer than five positional bytes in common are
   dropped by their tally, the others are verified bit by bit.  Only links between fingerprints that aren't
   connected yet are handed on, so a large group of near copies doesn't become all of its pairs.
4. An entry that lists more than :data:`LISTED` fingerprints is split.  Its open bits are cut into four parts, one
   of which must agree in a linked pair, and each part makes an entry of its own.  After four cuts 12 bits
   are open, so no list can be longer than that whatever the corpus holds.

Texts that are NULL or have no words have the fingerprint zero and are linked like any other.  Rows with a NULL
id get a fingerprint but are linked with nothing.  Repeated rows are reported one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.similar import components
from rowforge.session import run_dir

SHINGLE_WORDS = 3
SEED = 42
DIFFERENT_BITS = 3
COMMON_BYTES = 8 - DIFFERENT_BITS
LISTED = 4096  # fingerprints compared in one piece
CUTS = 4
HASHED = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: bytes | None) -> bytes:
    """The fingerprint of a UTF-8 text, highest byte first."""
    words = (text or b"").lower().split()  # of bytes: only A-Z and only \x20 and \x09-\x0D
    if not words:
        return bytes(8)
    if len(words) < SHINGLE_WORDS:
        return xxhash.xxh64_digest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS))))
    hashes, counts, total = map(xxhash.xxh64_digest, shingles, repeat(SEED)), np.zeros(64, np.int64), 0
    while part := b"".join(islice(hashes, HASHED)):
        counts += np.unpackbits(np.frombuffer(part, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(part) // 8
    return np.packbits(2 * counts > total).tobytes()


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``id`` and ``fingerprint`` as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(fingerprint(text.as_py()) for text in batch.column(1).cast(pa.large_binary()))
            yield pa.record_batch([batch.column(0), pa.array(np.frombuffer(found, ">i8").astype(np.int64))],
                                  names=["id", "fingerprint"])

    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {kind}, fingerprint long"))


def index_masks() -> list[list[int]]:
    """The bits that the entries of the index fix: first three bytes of a half, then ever more of the open bits.

    The masks of each level come in the order of those they refine, four for each.
    """
    levels = [[sum(0xFF << 8 * (4 * half + i) for i in range(4) if i != left_out) for half in (0, 1) for left_out in range(4)]]
    for _ in range(CUTS):
        finer = []
        for mask in levels[-1]:
            open_bits = [bit for bit in range(64) if not mask >> bit & 1]
            finer += [mask | sum(1 << int(bit) for bit in part) for part in np.array_split(open_bits, DIFFERENT_BITS + 1)]
        levels.append(finer)
    return levels


def links_within(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all linked fingerprints of each list; the list of ``values[i]`` reaches up to ``ends[i]``."""
    group, place = np.arange(len(values)), np.arange(len(values))
    first, second = [values[:0]], [values[:0]]
    for distance in range(1, len(values)):
        place = place[place + distance < ends[place]]
        if not len(place):
            break
        a = place[group[place] != group[place + distance]]
        different = values[a] ^ values[a + distance]
        common = (different.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        a, different = a[common >= COMMON_BYTES], different[common >= COMMON_BYTES]
        a = a[np.bitwise_count(different) <= DIFFERENT_BITS]
        first.append(values[a])
        second.append(values[a + distance])
        while len(a := a[group[a] != group[a + distance]]):
            low, high = np.minimum(group[a], group[a + distance]), np.maximum(group[a], group[a + distance])
            np.minimum.at(group, high, low)
            while (group[group] != group).any():
                group = group[group]
    return np.concatenate(first), np.concatenate(second)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _links(entries: DataFrame) -> DataFrame:
    """The links ``a``, ``b`` among the fingerprints listed under each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            a, b = links_within(values, np.repeat(np.cumsum(sizes), sizes))
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    lists = entries.groupBy("mask", "bytes").agg(F.collect_list("fingerprint").alias("listed"))
    return lists.filter(F.size("listed") > 1).select("listed").mapInArrow(run, "a long, b long")


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the ``distinct`` fingerprints within reach of each other."""
    spark = distinct.sparkSession
    path, levels = run_dir(spark, "fingerprint-links"), index_masks()
    masks = F.explode(F.array(*[F.lit(_signed(mask)) for mask in levels[0]]))
    entries = distinct.select("fingerprint", masks.alias("mask"))
    for level in range(CUTS + 1):
        entries = entries.withColumn("bytes", F.col("fingerprint").bitwiseAND(F.col("mask")))
        if level == CUTS:
            _links(entries).write.mode("append").parquet(path)
            break
        long = entries.groupBy("mask", "bytes").count().filter(F.col("count") > LISTED).select("mask", "bytes")
        long_path = run_dir(spark, "long-lists")
        long.write.parquet(long_path)
        long = spark.read.schema("mask long, bytes long").parquet(long_path)
        _links(entries.join(long, ["mask", "bytes"], "left_anti")).write.mode("append").parquet(path)
        if long.isEmpty():
            break
        finer = [(_signed(levels[level][i // (DIFFERENT_BITS + 1)]), _signed(mask)) for i, mask in enumerate(levels[level + 1])]
        entries = (entries.join(long, ["mask", "bytes"], "left_semi")
                   .join(F.broadcast(spark.createDataFrame(finer, "mask long, finer long")), "mask")  # 2,048 rows at most
                   .select("fingerprint", F.col("finer").alias("mask")))
    return spark.read.schema("a long, b long").parquet(path)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id it can be
    reached from."""
    spark = documents.sparkSession
    path = run_dir(spark, "fingerprints")
    found = fingerprints(documents, id_column, text_column)
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    classes = found.filter("id is not null").groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = components(linked_fingerprints(classes.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    placed = (classes.join(linked, "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(named, "fingerprint", "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
