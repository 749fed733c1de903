"""The file loads agree with a line-by-line reading of the landed files."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from eodspark.plans import derivatives_jobs
from eodspark.tables import BAR_COLUMNS


def _files(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def _bar_tuple(bar: dict) -> tuple:
    return tuple(bar[c] for c in BAR_COLUMNS)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_watchlist_exports_load_takes_preferred_file_and_first_line(spark, tables):
    rows = brute.export_rows(_files(tables, "watchlist_files"))
    got = {(r["as_of_date"], r["sc_code"]): r.asDict()
           for r in derivatives_jobs.watchlist_exports_load_job(spark, tables).collect()}
    assert set(got) == set(rows)
    for key, rec in rows.items():
        g = got[key]
        assert g["source"] == rec["source"]
        for c in ("sc_name", "nse_symbol", "direction", "strategy_type"):
            assert g[c] == rec.get(c), (key, c)
        for c in ("close_price", "momentum_3d", "volume_ratio", "atr_pct", "options_score",
                  "ml_score", "combined_ml_score"):
            assert g[c] == brute.to_double(rec.get(c)), (key, c)


def test_decimal_parsing_rounds_half_up():
    assert brute._decimal("12.345") == Decimal("12.35")
    assert brute._decimal("") == Decimal("0.00")
    assert brute._decimal("N/A") is None
    assert brute._count("1200.0") is None
