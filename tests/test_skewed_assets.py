"""Hits of a much-detected asset are spread over several tasks when they meet the asset table."""

from pyspark.sql import functions as F

from airtime.plans.stages import detections
from airtime.sources.tables import Sources

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_hot_asset_is_split(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.01")
    hot = src.assets.orderBy("asset_id").first()["asset_id"]
    hits = src.client_hits.withColumn("asset_id", F.when(F.col("client_hit_id") % 3 == 0, F.lit(hot)).otherwise(F.col("asset_id")))
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        found = detections(src.replace(client_hits=hits), None)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    joins = [line for line in plan.split("Initial Plan")[0].splitlines() if "SortMergeJoin" in line and "asset_id" in line]
    assert joins and all("skew=true" in line for line in joins), plan
