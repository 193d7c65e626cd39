"""Source tables, read with fixed schemas from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtime.schemas import SOURCE_SCHEMAS


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``<location>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{location.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy access to the source tables of one folder; any table may be replaced by a DataFrame.

    ``Sources(spark, folder).client_hits`` reads the table on first use. Pass overrides such
    as ``Sources(spark, folder, client_hits=jdbc_df)`` to feed a table from elsewhere.
    """

    def __init__(self, spark: SparkSession, location: str | None = None, **tables: DataFrame):
        self.spark = spark
        self.location = location
        self._tables: dict[str, DataFrame] = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._tables:
            if self.location is None:
                raise AttributeError(f"table {name} was not given")
            self._tables[name] = scan_table(self.spark, self.location, name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables swapped for other DataFrames."""
        merged = dict(self._tables)
        merged.update(tables)
        return Sources(self.spark, self.location, **merged)
