"""Shards: the smallest possible largest shard, equal texts together, gapless places."""

import itertools
import random

from rowforge.llm.sharding import document_shards, shard_by_bytes, smallest_cuts


def test_smallest_cuts_against_every_partition():
    chance = random.Random(5)
    for _ in range(200):
        sizes = [chance.choice([0, 1, 2, 5, 30]) for _ in range(chance.randint(1, 8))]
        shards = chance.randint(1, 4)

        def largest(cuts):
            ends = [0, *cuts, len(sizes)]
            return max(sum(sizes[a:b]) for a, b in itertools.pairwise(ends))

        best = min(largest(cuts) for count in range(shards)
                   for cuts in itertools.combinations(range(1, len(sizes)), count))
        cuts = smallest_cuts(sizes, shards)
        assert len(cuts) < shards and largest(cuts) == best


def _check(rows, shards=16):
    by_shard, homes = {}, {}
    for row in rows:
        by_shard.setdefault(row.shard, []).append(row.slot)
        homes.setdefault((row.text_crc32, row.size), set()).add(row.shard)
        assert row.law == "bytes" and row.grown_shard is None and 0 <= row.shard < shards
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert all(len(shards) == 1 for shards in homes.values())


def test_odd_rows(spark):
    rows = [(None, None, 1), (1, None, 1), (1, "", 2), (2, "same", 3), (2, "same", 3), (3, "é" * 10000, 4)]
    rows += [(i, "copy", 5) for i in range(50)]
    got = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string, shard long")).collect()
    assert len(got) == len(rows)
    _check(got)
    assert {r.size for r in got} == {1, 5, 20001}
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_are_balanced(spark, sf001):
    got = document_shards(spark, sf001).collect()
    _check(got)
    totals = {}
    for row in got:
        totals[row.shard] = totals.get(row.shard, 0) + row.size
    assert len(totals) == 16
    assert max(totals.values()) <= sum(totals.values()) / 16 + max(r.size for r in got)
