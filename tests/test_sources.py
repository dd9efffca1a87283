import os
from clickflow.sources.csv import parse_lines, read_click_csv
from clickflow.sources.parquet import read_dataset, write_dataset
from tests.fixtures import null_clicks


def test_csv_files_read_like_the_line_table(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/log_lines.parquet")
    local = lines.orderBy("file_name", "line_no").collect()
    files = {}
    for r in local:
        files.setdefault(r["file_name"], []).append(r["line"])
    for name, body in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(body) + "\n")
    from_files = read_click_csv(spark, scratch).drop("file_name")
    from_lines = parse_lines(lines, keep=[])
    key = from_lines.columns
    a = sorted(tuple(r) for r in from_lines.select(*key).fillna(-1).fillna("x").collect())
    b = sorted(tuple(r) for r in from_files.select(*key).fillna(-1).fillna("x").collect())
    assert len(a) == len(b)
    assert a == b


def test_strict_fields(spark):
    # Made-up CSV lines covering the rejected forms of each field.
    lines = [
        (1, "f", 1, "ip,app,device,os,channel,click_time,attributed_time,is_attributed"),
        (2, "f", 2, '"10",3,1,13,100,2017-11-06 14:00:00,,0\r'),
        (3, "f", 3, " 10,3a,3.0,NULL,١٢,2017-02-30 10:00:00,2017-11-06 14:00:00.5,1"),
        (4, "f", 4, "99999999999,3"),
        (5, "f", 5, ""),
        (6, "f", 6, "1,2,3,4,5,2017-11-06 14:00:00.1234567,,0,extra"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in parse_lines(df).collect()}
    assert set(got) == {2, 3, 4, 6}
    assert got[2]["ip"] == 10 and got[2]["is_attributed"] == 0 and got[2]["attributed_time"] is None
    assert [got[3][c] for c in ("ip", "app", "device", "os", "channel", "click_time")] == [None] * 6
    assert got[3]["attributed_time"].microsecond == 500000
    assert got[4]["ip"] is None and got[4]["app"] == 3 and got[4]["click_time"] is None
    assert got[6]["click_time"] is None and got[6]["is_attributed"] == 0


def test_parquet_overwrite_keeps_second_write(spark, scratch):
    df = null_clicks(spark)
    path = f"{scratch}/clicks"
    write_dataset(df, path)
    write_dataset(df.where("click_id < 4"), path)
    back = read_dataset(spark, path)
    assert back.count() == 3
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) <= 12
    assert back.schema == df.schema
