import datetime as dt
import glob

import pytest
from clickflow.plans import streams
from clickflow.sources.topic import RECORD_SCHEMA, batch_numbers

# Made-up messages: one valid click and one of each kind of malformed record.
MESSAGES = [
    b"0,10,3,1,13,100,2017-11-10 04:00:00",
    b"click_id,ip,app,device,os,channel,click_time",
    b"1,10,3",
    b"2,10,3,1,13,100,2017-11-10 04:00:00,9",
    b"3,x,3,1,13,100,2017-11-10 04:00:00",
    b"4,10,3,1,13,,2017-11-10 04:00:00",
    b"5,10,3,1,13,100,nope",
    b"",
    b"\xff\xfe,1",
    b"6,10,3,1,13,100,2017-11-10 04:00:00\r\n",
    b"7, 10,3,1,13,100,2017-11-10 04:00:00",
    b"8,10,3,1,13,4294967296,2017-11-10 04:00:00",
]
REASONS = [None, "header", "field_count", "field_count", "bad_integer", "null_field", "bad_timestamp", "empty",
           "bad_utf8", None, "bad_integer", "bad_integer"]


def _records(spark, payloads, start=0):
    t0 = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)
    rows = [(start + i, i % 3, t0 + dt.timedelta(seconds=i), bytearray(v)) for i, v in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _clicks(n, start=0):
    return [f"{start + i},{i % 7},{i % 5},1,13,{i % 11},2026-03-12 0{i % 10}:00:00".encode() for i in range(n)]


def test_batches_hold_consecutive_offsets(spark):
    records = _records(spark, _clicks(45), start=1000)
    got = {r["record_offset"]: r["segment"] for r in batch_numbers(records, 20).collect()}
    assert got[1000] == 0 and got[1019] == 0 and got[1020] == 1 and got[1044] == 2


@pytest.mark.parametrize("records", [0, 1000])
def test_streams_of_no_or_one_batch(spark, small_dir, scratch, records):
    spark.read.parquet(f"{small_dir}/click_stream.parquet").limit(records).write.parquet(f"{scratch}/click_stream.parquet")
    for name in ("model_runs", "model_coefficients"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    both = streams.stream_matches_batch(spark, scratch).collect()
    assert all(r.matches for r in both) and bool(both) == bool(records)
    assert streams.delivered_batches(spark, scratch).count() == records
    jobs = [streams.streamed_scores, streams.streamed_messages, streams.packed_predictions, streams.quarantined_records, streams.clean_batches]
    if not records:
        assert [job(spark, scratch).count() for job in jobs] == [0] * 5
