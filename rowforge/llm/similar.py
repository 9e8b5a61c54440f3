"""Near-duplicate documents: an exact Jaccard join over word shingles, as a grouped prefix join.

A document is the set of its distinct five-word shingles.  Two documents are linked when their sets overlap
by at least 80 % of their union; linked documents and everything reachable from them form a component.

1. Documents with equal sets are one class; from here on only classes count.
2. A first filter publishes the three tenths of each class's shingles with the smallest hashes.  Linked classes
   share a known number of these, so a class that shares fewer with all others together is done.
3. For the classes that are left, shingles are ordered from rare to frequent.  Linked classes have a common
   shingle in their prefixes, the first fifth of that order.  Classes with the same size and prefix are one
   group, and groups are compared by size and by the place of the common shingle.
4. Groups that meet at a shingle are first compared with one of them only, the one that is nearest to all
   of its rare end.  Most members of a large group of near copies are connected after that, and only pairs
   from different components are expanded to their members and verified.  So a large group doesn't become
   all of its pairs, and no link between components is missed.

Texts that are NULL or have no words have no shingles and are linked with nothing.  Rows with a NULL id are
linked with nothing either.  Repeated rows are reported one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.llm.wordhash import mix, shingle_sets
from rowforge.session import run_dir

SEEN_CLASSES = 500_000  # per task: how many classes are remembered to publish each only once
SENT_ROWS = 1 << 18  # shingles handed over to Spark at a time
BROADCAST_BYTES = 64 << 20  # ids up to this size go to the texts; beyond it, texts and ids are shuffled


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame as a written table, which a lost executor can't take away."""
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _chosen(ids: DataFrame, name: str) -> DataFrame:
    """The distinct ids, to join texts with: sent to every executor if their measured size allows it."""
    ids = _stored(ids.distinct(), name)
    size = ids.agg(F.sum(F.octet_length(F.col(ids.columns[0]).cast("string")) + 8)).first()[0] or 0
    return F.broadcast(ids) if size <= BROADCAST_BYTES else ids


def _signature(shingles: np.ndarray) -> int:
    return int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).view(np.int64))


def published(size: int) -> int:
    """How many of its smallest hashes a class publishes: what a partner may lack, and :func:`in_common` more."""
    return size - -(-4 * size // 5) + in_common(size)


def in_common(size: int) -> int:
    """How many published hashes a class of this size shares with every linked class that isn't smaller."""
    return max(1, size // 10)


def describe(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document: ``id``, ``size`` (number of shingles) and ``class`` (a hash of the set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _signature(s)) for s in shingle_sets(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array([n for n, _ in found], pa.int64()),
                                   pa.array([c for _, c in found], pa.int64())], names=["id", "size", "class"])

    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {kind}, size long, class long"))


def _shingle_rows(texts: DataFrame, whole: bool) -> DataFrame:
    """A row for every shingle (``whole``) or every published one: ``shingle``, ``class``, ``size``."""

    def rows(parts: list[np.ndarray], classes: list[int], sizes: list[int]) -> pa.RecordBatch:
        counts = [len(part) for part in parts]
        return pa.record_batch([pa.array(np.concatenate(parts).view(np.int64)),
                                pa.array(np.repeat(np.array(classes, dtype=np.int64), counts)),
                                pa.array(np.repeat(np.array(sizes, dtype=np.int64), counts))],
                               names=["shingle", "class", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        parts, classes, sizes, held = [], [], [], 0
        for shingles in (shingles for batch in batches for shingles in shingle_sets(batch.column(0))):
            name = _signature(shingles)
            if not len(shingles) or name in seen:
                continue
            if len(seen) >= SEEN_CLASSES:
                seen.clear()
            seen.add(name)
            parts.append(shingles if whole else shingles[:published(len(shingles))])
            classes.append(name)
            sizes.append(len(shingles))
            held += len(parts[-1])
            if held >= SENT_ROWS:
                yield rows(parts, classes, sizes)
                parts, classes, sizes, held = [], [], [], 0
        if parts:
            yield rows(parts, classes, sizes)

    return texts.mapInArrow(run, "shingle long, class long, size long")


def _possible(texts: DataFrame) -> DataFrame:
    """Classes that share enough published shingles with other classes."""
    same = Window.partitionBy("shingle")
    partner = F.ceil(F.col("size") * 4 / 5)
    return (_shingle_rows(texts, whole=False)
            .withColumn("shared", F.min("class").over(same) != F.max("class").over(same)).filter("shared")
            .groupBy("class", "size").agg(F.count_distinct("shingle").alias("shared"))
            .filter(F.col("shared") >= F.greatest(F.lit(1), F.floor(partner / 10))).select("class"))


def _ordered(texts: DataFrame) -> DataFrame:
    """Per class: its ``size`` and its ``common`` shingles (those of several classes), from rare to frequent."""
    rows = _shingle_rows(texts, whole=True).repartition("shingle").distinct()  # one shuffle serves the window too
    # One list per document, of its own shingles.
    return (rows.withColumn("classes", F.count("*").over(Window.partitionBy("shingle"))).filter("classes > 1")
            .groupBy("class", "size").agg(F.sort_array(F.collect_list(F.struct("classes", "shingle"))).alias("common"))
            .select("class", "size", F.col("common.shingle").alias("common")))


def _prefixes(classes: DataFrame) -> DataFrame:
    """Classes with their ``group`` and, per shingle of the prefix, its ``place`` in the order."""
    own = F.col("size") - F.size("common")  # shingles of no other class come first
    reach = F.greatest(F.lit(0), F.col("size") - F.ceil(F.col("size") * 4 / 5) + 1 - own).cast("int")
    return (classes.withColumn("own", own).withColumn("prefix", F.slice("common", F.lit(1), reach))
            .filter(F.size("prefix") > 0)
            .withColumn("group", F.xxhash64("size", "own", "prefix")))


def _enough(overlap: Column, first_size: Column, second_size: Column) -> Column:
    """100 * overlap >= 80 * union, in whole numbers."""
    return 9 * overlap >= 4 * (first_size + second_size)


def _linked(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of classes whose sets overlap enough."""
    side = lambda name: classes.select(F.col("class").alias(name), F.col("size").alias(f"{name}_size"),
                                       F.col("common").alias(f"{name}_common"))
    overlap = F.size(F.array_intersect("a_common", "b_common"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(_enough(overlap, F.col("a_size"), F.col("b_size"))).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """The connected components of links (``a``, ``b``): every ``node`` with the ``component`` it belongs to.

    Each round points every node at its smallest neighbour, follows the pointers twice and contracts the
    links, until none is left.
    """
    links, labels = _stored(links, "links"), None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = _stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")), "pointers")
        for _ in range(2):
            beyond = nearest.select(F.col("a").alias("to"), F.col("to").alias("beyond"))
            nearest = _stored(nearest.join(beyond, "to").select("a", F.col("beyond").alias("to")), "pointers")
        move = lambda frame, column: frame.join(nearest.withColumnRenamed("a", column), column, "left").withColumn(
            column, F.coalesce("to", column)).drop("to")
        fresh = nearest.select(F.col("a").alias("node"), F.col("to").alias("component"))
        labels = fresh if labels is None else _stored(move(labels, "component"), "labels")
        links = _stored(move(move(links, "a"), "b").filter("a != b").distinct(), "links")
    return labels.select("node", "component") if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def class_components(texts: DataFrame) -> DataFrame:
    """Components of linked classes among the ``texts``: ``node`` and ``component``."""
    classes = _stored(_ordered(texts), "ordered-shingles")
    members = _stored(_prefixes(classes).select("class", "size", "own", "prefix", "group"), "prefixes")
    groups = members.groupBy("group", "size", "own", "prefix").agg(F.min("class").alias("first"))
    rows = _stored(groups.select("group", "size", "first", F.posexplode("prefix").alias("place", "shingle"), "own")
                   .withColumn("place", F.col("own") + F.col("place")), "prefix-shingles")

    # Links with one class per shingle and per group.
    centres = rows.groupBy("shingle").agg(F.min_by(F.struct("first", "size"), F.struct("place", "first")).alias("centre"))
    to_centre = rows.join(_stored(centres, "centres"), "shingle").filter(
        _enough(F.least("size", "centre.size"), F.col("size"), F.col("centre.size")))
    near = to_centre.select(F.col("first").alias("a"), F.col("centre.first").alias("b"))
    inside = members.join(_stored(groups.select("group", "first"), "groups"), "group").select(
        F.col("class").alias("a"), F.col("first").alias("b"))
    links = _stored(_linked(near.unionByName(inside).filter("a != b").distinct(), classes), "first-links")
    found = components(links).withColumnRenamed("node", "class")

    # The rest: pairs of groups that may be linked and whose members aren't all connected yet.
    placed = _stored(members.select("class", "group").join(found, "class", "left").select(
        "class", "group", F.coalesce("component", "class").alias("component")), "members")
    spread = _stored(placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")), "spread")
    at = Window.partitionBy("shingle")
    open_rows = _stored(rows.select("shingle", "place", "size", "group").join(spread, "group")
                        .withColumn("open", F.min("low").over(at) != F.max("high").over(at)).filter("open"), "open-shingles")
    other = open_rows.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("place", "size", "group", "low", "high")))
    meeting = open_rows.join(other, "shingle").filter(
        (F.col("group") <= F.col("other_group"))
        & _enough(F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")),
                  F.col("size"), F.col("other_size"))
        & ~((F.col("low") == F.col("high")) & (F.col("low") == F.col("other_low")) & (F.col("low") == F.col("other_high"))))
    side = lambda group, name: placed.select(F.col("group").alias(group), F.col("class").alias(name),
                                             F.col("component").alias(f"{name}_component"))
    rest = (meeting.select("group", "other_group").distinct().join(side("group", "a"), "group")
            .join(side("other_group", "b"), "other_group").filter("a_component != b_component").select("a", "b"))
    more = _stored(_linked(rest, classes), "more-links")
    return found.withColumnRenamed("class", "node") if more.isEmpty() else components(links.unionByName(more))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``, the smallest id it can be reached from."""
    described = _stored(describe(documents, id_column, text_column), "documents")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    classes = _stored(described.filter("size > 0 and id is not null").groupBy("class")
                      .agg(F.min("id").alias("first_id"), F.count("*").alias("documents")), "classes")
    possible = _stored(_possible(texts.select("text")), "possible-classes")
    wanted = possible.join(classes, "class").select(F.col("first_id").alias("id"))
    linked = class_components(texts.join(_chosen(wanted, "possible-ids"), "id", "left_semi").select("text"))

    placed = classes.join(linked.withColumnRenamed("node", "class"), "class", "left").filter(
        "documents > 1 or component is not null").withColumn("component", F.coalesce("component", "class"))
    placed = _stored(placed.select("class", "component", "first_id"), "placed")
    smallest = _stored(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "components")
    named = _stored(placed.join(smallest, "component").select("class", "component_id"), "named")
    alone = (F.col("size") == 0) | F.col("id").isNull()
    return described.join(named, "class", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.coalesce("component_id", "id")).alias("component_id"))


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows without near copies: of every component the one with the smallest id stays, with all columns.

    Rows that repeat an id and its text count as copies of each other.
    """
    found = _stored(near_duplicates(documents, id_column, text_column), "near-duplicates")
    copies = found.filter(F.col("component_id") != F.col(id_column)).select(id_column)
    repeated = _chosen(found.filter("n_shingles > 0 and component_id is not null")
                       .groupBy(id_column, "n_shingles").count().filter("count > 1").select(id_column), "repeated-ids")
    kept = documents.join(_chosen(copies, "copies"), id_column, "left_anti").select(documents.columns)
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, id_column, "left_anti").select(documents.columns).unionByName(
        kept.join(repeated, id_column, "left_semi").select(documents.columns).dropDuplicates([id_column, text_column]))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
