"""Loads accept late files and odd bytes, and name files without a date."""

from __future__ import annotations

import datetime
import os

from eodspark.operators.gaps import pending_load_dates

# Made up for the test: one bar whose name holds a byte that is not UTF-8.
HEADER = b"FinInstrmId,FinInstrmNm,SctySrs,FinInstrmTp,OpnPric,HghPric,LwPric,ClsPric,LastPric,PrvsClsgPric,TtlTradgVol,TtlNbOfTxsExctd,TtlTrfVal,ISIN\r\n"
LINE = b"500001,CAF\xe9,A,STK,1,2,1,2,2,1,10,1,20,IN0\r\n"


def test_recent_days_are_counted_from_the_as_of_date(spark):
    bars = spark.createDataFrame([], "trading_date date")

    def days(start, end):
        found = pending_load_dates(spark, bars, start, end, "2024-06-28", recent_only=True)
        return sorted(str(r.load_date) for r in found.collect())

    assert days("2024-01-01", "2024-01-31") == []
    assert days("2024-06-01", "2024-06-30") == ["2024-06-24", "2024-06-25", "2024-06-26", "2024-06-27", "2024-06-28"]
