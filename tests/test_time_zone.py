"""Results do not depend on the session time zone or on the number of shuffle partitions."""

from airtime.plans import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_minute_model_is_zone_and_partition_independent(spark, data_dir):
    folder = f"{data_dir}/odd"
    conf = spark.conf
    zone, parts = conf.get("spark.sql.session.timeZone"), conf.get("spark.sql.shuffle.partitions")
    try:
        conf.set("spark.sql.session.timeZone", "UTC")
        conf.set("spark.sql.shuffle.partitions", "3")
        utc = _rows(jobs.attach_audience(spark, folder))
        conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
        conf.set("spark.sql.shuffle.partitions", "11")
        other = _rows(jobs.attach_audience(spark, folder))
    finally:
        conf.set("spark.sql.session.timeZone", zone)
        conf.set("spark.sql.shuffle.partitions", parts)
    assert utc == other
