"""Writes that are stopped, overtaken or replayed leave every slice as one clean run would."""

import datetime as dt

import pytest

from airtime.functions.text import parse_decimal_cell
from airtime.session import scratch_dir
from airtime.sources.store import ClientStore, SliceConflict
from airtime.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Sources(spark, f"{data_dir}/odd")


def _rows(spark, *pairs):
    return spark.createDataFrame(pairs, "client_id long, v long")


def test_two_writers_keep_each_others_slices(spark):
    store = ClientStore(spark, scratch_dir(spark, "test-writers"))
    store.replace("t", _rows(spark, (1, 1)), [1])
    seen = store.manifest("t")
    publish, done = store.fs.publish_new, []

    def overtaken(path, text):
        if not done:
            done.append(1)
            ClientStore(spark, store.root).replace("t", _rows(spark, (2, 2)), [2])
        return publish(path, text)

    store.fs.publish_new = overtaken
    store.replace("t", _rows(spark, (3, 3)), [3])
    assert sorted(map(tuple, store.read("t").select("client_id", "v").collect())) == [(1, 1), (2, 2), (3, 3)]
    with pytest.raises(SliceConflict):
        store.replace("t", _rows(spark, (2, 9)), [2], seen)


def test_decimal_cells_are_judged_by_value(spark):
    cells = [("1.50000", "1.5000"), (".5", "0.5000"), ("0012", "12.0000"), ("0", "0.0000"), ("0.000000", "0.0000"), ("7.", "7.0000"),
             ("1.00001", None), ("100000000000000", None), ("99999999999999.9999", "99999999999999.9999"), (".", None), ("", None), ("-1", None),
             ("1e3", None), (None, None)]
    got = spark.createDataFrame([(c,) for c, _ in cells], "c string").select(parse_decimal_cell("c").cast("string")).collect()
    assert [r[0] for r in got] == [v for _, v in cells]
