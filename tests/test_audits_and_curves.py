"""Volatility curves, symbol suggestions, exit audits and archives, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from eodspark.operators.options import symbol_suggestions, volatility_curves
from eodspark.sources import landed

CONTRACTS = "trading_date date, symbol string, expiry_date date, strike_price decimal(15,2), option_type string, close_price decimal(15,2)"
BARS = "sc_code string, trading_date date, close_price decimal(15,2), high_price decimal(15,2), sc_name string"
MAP = "sc_code string, nse_symbol string, variant string"
FIRST, SECOND, EXPIRY = dt.date(2024, 3, 1), dt.date(2024, 3, 4), dt.date(2024, 4, 25)


def _smile(x):
    return 0.3 - 0.2 * x + 1.5 * x * x


def test_curves_equal_least_squares_over_the_points(spark, mid_dir):
    from eodspark.plans.derivatives_jobs import implied_volatility_job, volatility_curves_job

    points = implied_volatility_job(spark, mid_dir).where("implied_vol is not null").toPandas()
    strike = points["strike_price"].astype(float)
    points = points[np.where(points["option_type"] == "CE", strike >= points["spot"], strike < points["spot"])]
    points["x"] = np.log(points["strike_price"].astype(float) / points["spot"])
    want = {}
    for key, own in points.groupby(["trading_date", "symbol", "expiry_date"]):
        if len(own) >= 4 and own["option_type"].nunique() == 2:
            curve = np.polyfit(own["x"], own["implied_vol"], 2)
            want[key] = [len(own), *np.polyval(curve, [own["x"].min(), 0, own["x"].max()])]
    found = {(r.trading_date, r.symbol, r.expiry_date): [r.points, r.low_vol, r.atm_vol, r.high_vol]
             for r in volatility_curves_job(spark, mid_dir).collect()}
    assert found.keys() == want.keys() and len(want)
    for key, values in want.items():
        assert np.allclose(found[key], values, rtol=1e-6, atol=1e-7)


def test_misspelt_shortened_and_joined_names_find_their_symbols(spark):
    names = {"1": "Tata-Motors Ltd", "2": "TATAMOTRS", "3": "infosys   2 technologies", "4": "Xy", "5": None, "6": "mapped TATAMOTORS"}
    bars = spark.createDataFrame([(code, FIRST, None, None, name) for code, name in names.items()], BARS)
    listed = spark.createDataFrame([("TATAMOTORS", 1), ("INFY", 2), ("INFOSYSTECH", 3), ("XY", 4), ("TATA", 5)], "nse_symbol string, priority int")
    mapped = spark.createDataFrame([("6", "TATAMOTORS", "setup")], MAP)
    found = {(r.sc_code, r.nse_symbol): (r.similarity, r.rank) for r in symbol_suggestions(bars, mapped, listed).collect()}
    assert found == {("1", "TATAMOTORS"): (1.0, 1), ("1", "TATA"): (1.0, 2), ("2", "TATA"): (1.0, 1),
                     ("2", "TATAMOTORS"): (5 / 8, 2), ("3", "INFOSYSTECH"): (1.0, 1)}


def _archive(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return out.getvalue()


def test_archived_lines_equal_the_lines_of_the_text(spark, monkeypatch):
    monkeypatch.setattr(landed, "BLOCK_BYTES", 7)
    texts = [" A ,b\r\n1,\"x,y\"\n\n2,é\r\n\r\n3,", "A,b", "", "A\n\n\n", "a\r\nb\rc\n", "A,b\n" + "4,z\n" * 50]
    rows = [(str(i), _archive({"README": b"no", f"{i}.CSV": text.encode()}), text) for i, text in enumerate(texts)]
    whole = _archive({"a.csv": "\n".join(map(str, np.random.default_rng(1).integers(0, 9**9, 500))).encode()})
    rows += [("cut", whole[:len(whole) // 2], None), ("other", _archive({"x.txt": b"A\n1"}), None), ("none", None, None),
             ("damaged", whole[:1000] + bytes(9) + whole[1009:], None)]
    files = spark.createDataFrame(rows, "path string, content binary, text string")
    found = landed.archive_lines(files, ".csv", ["path"], F.upper)
    want = landed.file_lines(files.where("text is not null"), F.col("text"), ["path"], F.upper)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    state = {r.path: r.ok for r in files.select("path", landed.has_member(F.col("content"), ".csv").alias("ok")).collect()}
    assert state == {**{str(i): True for i in range(6)}, "cut": False, "other": False, "none": False, "damaged": False}


def test_a_large_member_is_never_in_memory_as_a_whole():
    blob = _archive({"a.csv": b"code,name,price\n" * 8_000_000})
    tracemalloc.start()
    lines = sum(map(len, landed.member_lines(blob, "")))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lines == 8_000_001 and peak < 30_000_000
