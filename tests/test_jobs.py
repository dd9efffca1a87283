"""The dataset and retrain jobs end to end, on a small log with a real test range."""

import os

import pytest
from clickflow.plans import datasets
from clickflow.sources.tables import read_table


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("jobs"))
    log = read_table(spark, small_dir, "click_log")
    out = datasets.build_initial_datasets(log, f"{root}/datasets", 3000, 1000, 1500)
    return root, out


def test_initial_datasets_layout(spark, built):
    root, out = built
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 3000, "test": 1500}
    for name in ("staged", "train", "test"):
        assert os.path.isdir(f"{root}/datasets/{name}")
    assert len([f for f in os.listdir(f"{root}/datasets/train") if f.endswith(".parquet")]) <= 12


def test_refresh_refuses_a_prefix_into_the_test_range(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "click_log")
    with pytest.raises(ValueError, match="test range"):
        datasets.refresh_training_set(log, f"{tmp_path}/d", rows=800_000)
    assert not os.path.exists(f"{tmp_path}/d")
