"""Implied volatility, max pain, outcomes of setups, and the audit of landed files, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import math
import zipfile
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F
from eodspark.operators.options import setup_outcomes
from eodspark.sources.audit import audit_files

DAY = dt.date(2024, 5, 2)
CONTRACTS = ("trading_date date, instrument string, symbol string, expiry_date date, strike_price decimal(15,2), option_type string, "
             "open_price decimal(15,2), high_price decimal(15,2), low_price decimal(15,2), close_price decimal(15,2), "
             "settle_price decimal(15,2), contracts bigint, value_in_lakhs decimal(20,2), open_interest bigint, "
             "change_in_oi bigint, loaded_at timestamp")


def _contract(day, symbol, expiry, strike, kind, prices=(1, 1, 1, 1), held=0, loaded=1):
    return (day, "OPTSTK", symbol, expiry, Decimal(strike), kind, *map(Decimal, prices), Decimal(1), 1, Decimal(1), held, 0,
            dt.datetime(2024, 6, loaded))


def test_setups_meet_the_next_session(spark):
    expiry = DAY + dt.timedelta(7)
    setup = (DAY, "1", "X", 100.0, "CE", expiry, 3.0)
    setups = [setup, (DAY, "2", "X", 110.0, "CE", expiry, 3.0), (DAY, "3", "X", 120.0, "PE", expiry, 3.0),
              (DAY + dt.timedelta(9), "1", "X", 100.0, "CE", expiry, 3.0)]
    session, month = DAY + dt.timedelta(4), DAY + dt.timedelta(28)
    rows = [_contract(session, "X", month, 100, "CE", ("2.10", "3.15", "1.06", "1.05")),
            _contract(session, "X", month, 100, "CE", (9, 9, 9, 9), loaded=0 + 1, held=-1),
            _contract(session, "X", month + dt.timedelta(28), 100, "CE", (8, 8, 8, 8)),
            _contract(session, "X", DAY, 100, "CE", (7, 7, 7, 7)), _contract(session, "X", month, 110, "CE", (0, 0, 0, 0)),
            _contract(DAY, "X", month, 120, "PE")]
    found = setup_outcomes(
        spark.createDataFrame(setups, "setup_date date, sc_code string, nse_symbol string, recommended_strike double, "
                                      "recommended_option_type string, expiry_date date, estimated_premium double"),
        spark.createDataFrame(rows, CONTRACTS)).orderBy("setup_date", "sc_code").collect()
    assert [(r.session_date, r.status, r.listed_expiry) for r in found] == [
        (session, "TRADED", month), (session, "NOT_TRADED", month), (session, "NOT_LISTED", None), (None, "PENDING", None)]
    first = found[0]
    assert (first.entry_premium, first.target_hit, first.stop_hit) == (Decimal("2.10"), True, False)
    assert abs(first.close_gain_pct + 50) < 1e-9 and abs(first.estimate_error_pct - 90 / 2.1) < 1e-9
    assert found[1].target_hit is None and found[1].entry_premium is None


def test_an_audit_reads_the_lines_once(spark):
    day, seen = dt.date(2024, 5, 2), spark.sparkContext.accumulator(0)
    files = spark.createDataFrame([("a", day, b"x"), ("b", day, b""), ("c", None, b"x"), (None, None, None), ("d", day, b"x"), ("d", day, b"x")],
                                  "path string, trading_date date, content binary")
    rows = [("a", day, "K", None), ("a", day, "K", None), ("a", day, None, None), ("a", day, "N", None), ("a", day, "K", "BAD_NUMBER"),
            ("a", day, None, "MISSING_CODE"), ("c", None, "K", "UNDATED_FILE"), ("d", day, None, "MISSING_CODE"), ("d", day, None, "MISSING_CODE")]

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    schema = "path string, trading_date date, code string, reject_reason string"
    lines = spark.createDataFrame(rows, schema).mapInPandas(counted, schema)
    loaded = spark.createDataFrame([(day, "K"), (day, "K"), (day, None), (None, "N"), (dt.date(2024, 5, 3), "N")], "trading_date date, code string")
    found = audit_files(files, F.length("content") == 0, lines, loaded, ["code", "trading_date"]).collect()
    none = (0, 0, 0, 0)
    assert sorted(map(tuple, found), key=str) == sorted([
        ("a", day, "READ", 6, 2, 1, 2), ("b", day, "EMPTY", *none), ("c", None, "UNDATED", *none), (None, None, "UNDATED", *none),
        *[("d", day, "READ", 2, 2, 0, 0)] * 2], key=str)
    assert seen.value == len(rows)
