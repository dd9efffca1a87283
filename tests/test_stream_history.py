"""Click histories do not depend on where micro-batches end, nor on a stop and restart."""

from pyspark.sql import functions as F

from clickflow.plans.streams import extend_click_histories
from clickflow.sources.topic import RECORD_SCHEMA, batch_numbers, write_topic


def test_histories_across_batches_and_a_restart(spark, scratch):
    # Made-up clicks of three IPs; every fifth is delivered again later, some of those with another IP.
    sent = [(i, i % 3, f"2026-03-12 00:{i * 7 % 60:02d}:00.5") for i in range(60)]
    sent += [(i, (i + i // 10) % 3, "2026-03-12 05:00:00") for i in range(0, 60, 5)] + [(100, 1, "2026-03-12 06:00:00")]
    rows = [(n, 0, None, f"{c},{ip},1,1,1,1,{at}".encode()) for n, (c, ip, at) in enumerate(sent)]
    rows.insert(7, (1000, 0, None, b"junk"))
    records = spark.createDataFrame(rows, RECORD_SCHEMA)

    expected, past, seen = set(), {}, set()
    for n, (click, ip, at) in enumerate(sent):
        if click not in seen:
            seen.add(click)
            seconds = int(at[11:13]) * 3600 + int(at[14:16]) * 60 + float(at[17:])
            before = past.setdefault(ip, [])
            expected.add((click, n, ip, len(before), seconds - before[-1] if before else None))
            before.append(seconds)

    for size in (100, 16):
        root = f"{scratch}/{size}"
        parts = batch_numbers(records, size)
        for half in (F.col("segment") < 2, F.col("segment") >= 2):
            write_topic(parts.where(half), f"{root}/topic")
            found = extend_click_histories(spark, f"{root}/topic", root)
        assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_a_micro_batch_takes_in_many_segments(spark, scratch):
    """Clicks made up for the test."""
    records = spark.createDataFrame([(n, 0, None, f"{n},{n % 3},1,1,1,1,2026-03-12 00:00:00".encode()) for n in range(40)], RECORD_SCHEMA)
    write_topic(batch_numbers(records, 10), f"{scratch}/topic")
    assert extend_click_histories(spark, f"{scratch}/topic", scratch).count() == 40
    assert spark.read.parquet(f"{scratch}/clean/clicks").select("batch_seq").distinct().count() == 1
