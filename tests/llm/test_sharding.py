"""Shards against their definition, on made-up texts with a large group of copies and odd rows."""

import collections
import glob
import random
import zlib

import pyarrow.parquet as pq

from clickflow.llm import sharding


def made_up(spark, n=400):
    draw = random.Random(5)
    texts = [None, None, "", "é" * 40, "same", "same"] + ["x" * 90] * (n // 2) + [f"{i} " * draw.randint(1, 60) for i in range(n // 2)]
    rows = [(i % (n - 3), t, f"s{i}", i, i * 0.5) for i, t in enumerate(texts)]  # a few ids occur twice
    return rows, spark.createDataFrame(rows, "doc_id long, text string, size string, key long, range double").repartition(5)


def test_every_row_has_a_place_and_shards_are_even(spark):
    rows, docs = made_up(spark)
    found = sharding.sharded(docs, shards=7, ranges=64).collect()
    slots, sizes = collections.defaultdict(list), collections.Counter()
    for r in found:
        data = (r.text or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(7))
    share = sum(sizes.values()) / 7
    assert all(abs(s - share) <= max(r.size for r in found) for s in sizes.values())
    assert sorted((r.doc_id, r.text or "", r.key, r.range) for r in found) == sorted((i, t or "", k, x) for i, t, _, k, x in rows)
    few = collections.defaultdict(set)
    for r in found:
        few[r.text].add(r.shard)
    assert len(few["x" * 90]) > 1 and all(len(s) == 1 for t, s in few.items() if t != "x" * 90)


def test_places_do_not_depend_on_the_partitions(spark):
    _, docs = made_up(spark)
    place = lambda d: {(r.key, r.shard, r.slot) for r in sharding.sharded(d, shards=7, ranges=16).collect()}
    unique = docs.dropDuplicates(["doc_id"]).sort("key")
    assert place(unique) == place(unique.repartition(3))


def test_written_shards_hold_the_rows_in_order(spark, scratch):
    rows, docs = made_up(spark)
    sharding.write_shards(docs, f"{scratch}/shards", 4)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(r.key for r in back.collect()) == [r[3] for r in rows]
    for shard in range(4):
        files = sorted(glob.glob(f"{scratch}/shards/shard={shard}/*.parquet"))
        slots = [s for f in files for s in pq.read_table(f, columns=["slot"])["slot"].to_pylist()]
        assert slots == list(range(len(slots)))


def test_empty_table(spark):
    _, docs = made_up(spark)
    assert sharding.sharded(docs.limit(0)).count() == 0
