"""Delimited text output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtime.operators.sheets import delimited_line


def write_delimited(df: DataFrame, path: str, columns: list[str] | None = None, partition_by: str | None = None,
                    sep: str = ",") -> None:
    """Write rows as ``.txt`` lines, every cell quoted, backslash-escaped, no header line.

    What an earlier run wrote to ``path`` is replaced. With ``partition_by`` each value gets its own folder.
    """
    cols = columns or [c for c in df.columns if c != partition_by]
    lines = df.select(*([partition_by] if partition_by else []), delimited_line(cols, sep).alias("value"))
    writer = lines.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)
