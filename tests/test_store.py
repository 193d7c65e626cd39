"""Client-sliced store: slice replacement, clearing, idempotence and resumed loads."""

from pyspark.sql import functions as F

from airtime.session import scratch_dir
from airtime.sources.store import ClientStore


def _rows(spark, pairs):
    return spark.createDataFrame(pairs, "client_id long, v long")


def _table(store, name):
    return sorted(tuple(r) for r in store.read(name).select("client_id", "v").collect())


def test_replacing_one_client_keeps_the_others(spark):
    store = ClientStore(spark, scratch_dir(spark, "test-store"))
    store.replace("t", _rows(spark, [(1, 10), (1, 11)]), [1])
    store.replace("t", _rows(spark, [(2, 20)]), [2])
    store.replace("t", _rows(spark, [(1, 12)]), [1])
    assert _table(store, "t") == [(1, 12), (2, 20)]


def test_empty_replacement_clears_the_client(spark):
    store = ClientStore(spark, scratch_dir(spark, "test-store"))
    store.replace("t", _rows(spark, [(1, 10), (2, 20)]), None)
    store.replace("t", _rows(spark, [(1, 10)]).limit(0), [1])
    assert _table(store, "t") == [(2, 20)]


def test_same_replacement_twice_gives_the_same_table(spark):
    store = ClientStore(spark, scratch_dir(spark, "test-store"))
    store.replace("t", _rows(spark, [(1, 10), (2, 20)]), None)
    store.replace("t", _rows(spark, [(1, 11)]), [1])
    first = _table(store, "t")
    store.replace("t", _rows(spark, [(1, 11)]), [1])
    assert _table(store, "t") == first


def test_unpublished_generation_is_invisible(spark):
    store = ClientStore(spark, scratch_dir(spark, "test-store"))
    store.replace("t", _rows(spark, [(1, 10)]), None)
    # A write that never published its manifest, as after a crash.
    _rows(spark, [(1, 99)]).write.partitionBy("client_id").parquet(f"{store.root}/t/data/gen=99999999999999999999-x")
    assert _table(store, "t") == [(1, 10)]
    assert store.read("t").where(F.col("v") == 99).count() == 0


def test_files_follow_the_data_and_not_the_tasks(spark):
    store = ClientStore(spark, scratch_dir(spark, "test-store"))
    store.replace("t", spark.range(0, 3000, 1, 16).select((F.col("id") % 3).alias("client_id"), F.col("id").alias("v")), None)
    assert len(store.read("t").inputFiles()) == 3
