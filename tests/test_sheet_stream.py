"""Workbook rows that arrive in one small file are typed by all cores."""

import datetime as dt

from airtime.schemas import SOURCE_SCHEMAS
from airtime.session import stored
from airtime.streaming import sheet_stream
from airtime.streaming.sheet_stream import SheetState


def test_rows_of_one_file_are_typed_by_all_cores(spark, tmp_path, monkeypatch):
    # A made-up workbook of one day; the last row has no readable minute.
    cells = [("book", "Sheet1", n, dt.datetime(2028, 8, 2), str(n), " Spain", "One ", "2028-08-01", f"{n // 60:02}:{n % 60:02}", "1.5", "2", None)
             for n in range(600)] + [("book", "Sheet1", 600, dt.datetime(2028, 8, 2), "600", "Spain", "One", "2028-08-01", "noon", "1", "2", "3")]
    rows = spark.createDataFrame(cells, SOURCE_SCHEMAS["audience_sheet_rows"]).coalesce(1)
    typed = []
    monkeypatch.setattr(sheet_stream, "stored", lambda df, purpose: typed.append(stored(df, purpose)) or typed[-1])
    state = SheetState(spark, str(tmp_path / "state"))
    state.apply(rows)
    assert len(typed[0].inputFiles()) == spark.sparkContext.defaultParallelism > 1
    assert state.delivered().where("territory = 'SPAIN' and channel = 'ONE' and average_audience = 1.5").count() == 600
    assert [r["sheet_row"] for r in state.quarantined().collect()] == [600]
