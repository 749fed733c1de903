"""Option pricing against closed forms computed in plain Python."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from eodspark.plans import derivatives_jobs


def _phi(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def _round_half_up(x: float, places: int = 2) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _black_scholes(spot, strike, years, sigma, rate, kind):
    d1 = (math.log(spot / strike) + (rate + sigma * sigma / 2) * years) / (sigma * math.sqrt(years))
    d2 = d1 - sigma * math.sqrt(years)
    if kind == "CE":
        return spot * _phi(d1) - strike * math.exp(-rate * years) * _phi(d2)
    return strike * math.exp(-rate * years) * _phi(-d2) - spot * _phi(-d1)


def test_black_scholes_prices_match_closed_form(spark, small_dir):
    rows = derivatives_jobs.black_scholes_prices_job(spark, small_dir).collect()
    assert rows
    for r in rows:
        days = (r["expiry_date"] - r["trading_date"]).days - 1
        years = max(days / 365.0, 0.001)
        spot, strike = r["spot"], float(r["strike_price"])
        if strike <= 0:
            intrinsic = max(spot - strike, 0.0) if r["option_type"] == "CE" \
                else max(strike - spot, 0.0)
            want = _round_half_up(intrinsic + 0.01 * spot)
        else:
            want = _round_half_up(max(_black_scholes(spot, strike, years, 0.25, 0.07,
                                                     r["option_type"]), 0.05))
        assert abs(r["model_price"] - want) < 1e-9, (r, want)


def test_option_chain_put_call_parity(spark, small_dir):
    spots = {(r["trading_date"], r["sc_code"]): r["spot"]
             for r in derivatives_jobs.strike_ladder_job(spark, small_dir).collect()}
    rows = derivatives_jobs.option_chain_job(spark, small_dir).collect()
    assert rows
    checked = 0
    for r in rows:
        if r["call_premium"] <= 0.05 or r["put_premium"] <= 0.05:
            continue
        days = (r["expiry"] - r["trading_date"]).days - 1
        years = max(days / 365.0, 0.001)
        spot = spots[(r["trading_date"], r["sc_code"])]
        parity = spot - r["strike"] * math.exp(-0.07 * years)
        # Each premium is rounded to a cent, so the difference may be off by one cent.
        assert abs((r["call_premium"] - r["put_premium"]) - parity) <= 0.01 + 1e-9, r
        checked += 1
    assert checked > 0


@pytest.fixture()
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("odd tables absent")
    return path


def test_black_scholes_prices_on_odd_rows_are_finite(spark, odd_dir):
    for r in derivatives_jobs.black_scholes_prices_job(spark, odd_dir).collect():
        assert r["model_price"] is not None and math.isfinite(r["model_price"])
        assert r["model_price"] >= 0.05 or float(r["strike_price"]) <= 0


def test_median_change_approx_is_within_one_percent_of_rank(spark, small_dir):
    from eodspark.plans import market_jobs
    exact = {}
    for r in spark.read.parquet(f"{small_dir}/equity_bars.parquet").collect():
        if r["prev_close"] and r["prev_close"] > 0 and r["no_of_shrs"] and r["no_of_shrs"] > 0 \
                and r["close_price"] and r["close_price"] > 0:
            chg = (float(r["close_price"]) - float(r["prev_close"])) / float(r["prev_close"]) * 100
            exact.setdefault(r["trading_date"], []).append(chg)
    got = {r["trading_date"]: r for r in market_jobs.median_change_approx_job(spark, small_dir)
           .collect()}
    assert set(got) == set(exact)
    for d, vals in exact.items():
        vals.sort()
        n = len(vals)
        g = got[d]
        assert g["n"] == n
        # Ranks are taken with a tolerance of a few units in the last place, since the
        # change can be computed with a different order of operations.
        eps = 1e-9 * max(1.0, abs(g["approx_median"]))
        below = sum(1 for v in vals if v < g["approx_median"] - eps)
        at_or_below = sum(1 for v in vals if v <= g["approx_median"] + eps)
        middle = (n + 1) / 2
        assert below - 0.01 * n - 1 <= middle <= at_or_below + 0.01 * n + 1, d
