"""Loading click files as they arrive."""

import pytest
from pyspark.sql import functions as F

from clickflow.plans import ingest, loading
from clickflow.schemas import STAGED_COLUMNS

HEADER = "ip,app,device,os,channel,click_time,attributed_time,is_attributed"
# Made-up lines, some of them damaged on purpose, with the reason each is put aside for.
LINES = [
    (HEADER, None), ("1,2,3,4,5,2026-03-02 00:00:00,,0", None), ('"1",2,3,4,5,2026-03-02 00:00:00,,0\r', None), ("1,2,3,4,,2026-03-02 00:00:00,,", None),
    ("1,2,3", "field_count"), ("1,2,3,4,5,2026-03-02 00:00:00,,0,9", "field_count"), ("", None), ("\r", None), (HEADER, "ip"), ("1,NA,3,4,x,2026-03-02 00:00:00,,0", "app"),
    ("1,2,3,4,5,2026-02-30 00:00:00,,0\r", "click_time"), ("1,2,3,4,5,2026-03-02 00:00:00,soon,0", "attributed_time"), (" 1,2,3,4,5,,,0", "ip"),
]


def lines_of(spark, *files):
    rows = [(100 * n + i, f"file{n}", i + 1, line) for n in files for i, (line, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, loading.LINE_SCHEMA)


def contents(spark, root):
    return sorted(map(str, loading.staged_clicks(spark, root).collect())), sorted(map(str, loading.quarantined_lines(spark, root).collect()))


def test_reasons_and_unchanged_text(spark, scratch):
    assert loading.load_new_files(lines_of(spark, 1), scratch) == 1
    aside = {r.line_no: (r.line, r.reason) for r in loading.quarantined_lines(spark, scratch).collect()}
    assert aside == {i + 1: (line, reason) for i, (line, reason) in enumerate(LINES) if reason}
    assert {r.line_no for r in loading.staged_clicks(spark, scratch).collect()} == {2, 3, 4}


def test_files_in_several_runs_and_after_a_failure(spark, scratch):
    loading.load_new_files(lines_of(spark, 1, 2, 3), f"{scratch}/together")
    root = f"{scratch}/apart"
    loading.load_new_files(lines_of(spark, 2), root)
    # A run that fails after its clicks are written, before its files are listed.
    whole = lines_of(spark, 1, 2, 3)
    empty = [F.lit(None).cast(loading.STAGED_SCHEMA[c].dataType).alias(c) for c in STAGED_COLUMNS]
    whole.where("file_name = 'file1'").select("file_name", "line_no", *empty).write.parquet(f"{root}/clicks/run=2")
    assert loading.staged_clicks(spark, root).count() == 3
    assert loading.load_new_files(whole, root) == 2
    assert loading.load_new_files(whole, root) == 0
    assert contents(spark, root) == contents(spark, f"{scratch}/together")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_data_line_is_loaded_or_put_aside(spark, data_root, folder):
    found = loading.loaded_lines(spark, f"{data_root}/{folder}")
    parsed = ingest.parsed_log_lines(spark, f"{data_root}/{folder}")
    assert found.count() == parsed.count() == found.select("line_id").distinct().count()
    assert found.join(parsed, ["file_name", "line_no"]).where("reason is null and ip is null and app is null and device is null and click_time is null").count() == 0
