"""Signal consumers against a plain reading: strikes, entries, movers and re-ranking."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq
import pytest

import brute
from eodspark.plans import derivatives_jobs, tracking_jobs


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def _close(a, b):
    return (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _half_even(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def _setup_specs(tables):
    specs = {s["nse_symbol"]: s for s in _rows(tables, "contract_specs")}
    mapped = {}
    for m in _rows(tables, "symbol_map"):
        if m["variant"] == "setup":
            mapped[m["sc_code"]] = min(mapped.get(m["sc_code"], m["nse_symbol"]), m["nse_symbol"])
    return {code: specs[sym] for code, sym in mapped.items() if sym in specs}


def test_directional_strikes(spark, tables):
    exports = brute.export_rows(_rows(tables, "watchlist_files"))
    specs = _setup_specs(tables)
    want = {}
    for (date, code), rec in exports.items():
        close = brute.to_double(rec.get("close_price"))
        if code not in specs or close is None or not close > 0:
            continue
        step = specs[code]["strike_interval"]
        atm = _half_even(close / step) * step
        d = (rec.get("direction") or "").strip().upper()
        if d == "":
            mom = brute.to_double(rec.get("momentum_3d"))
            d = "BULLISH" if mom is not None and mom > 0 else "BEARISH"
        if d == "BULLISH":
            legs = [("ATM", "CE", atm), ("OTM", "CE", atm + step), ("OTM2", "CE", atm + 2 * step)]
        elif d == "BEARISH":
            legs = [("ATM", "PE", atm), ("OTM", "PE", atm - step), ("OTM2", "PE", atm - 2 * step)]
        else:
            legs = [("ATM", "CE+PE", atm)]
        for label, kind, strike in legs:
            pct = 0.0 if label == "ATM" else abs(strike - close) / close * 100
            want[(date, code, label)] = (kind, strike, pct)
    got = {(r["as_of_date"], r["sc_code"], r["strike_type"]): r
           for r in derivatives_jobs.directional_strikes_job(spark, tables).collect()}
    assert set(got) == set(want)
    for k, (kind, strike, pct) in want.items():
        g = got[k]
        assert g["option_type"] == kind and _close(g["strike"], strike) and \
            _close(g["moneyness_pct"], pct), k


def test_position_entries(spark, tables):
    exports = brute.export_rows(_rows(tables, "watchlist_files"))
    newest = max(d for d, _ in exports)
    rows = [(c, r) for (d, c), r in exports.items() if d == newest]
    score_cols = ("options_score", "combined_score", "combined_ml_score", "confidence_score",
                  "score", "momentum_score")

    def score(r):
        for c in score_cols:
            v = brute.to_double(r.get(c))
            if v is not None:
                return v
        return 50.0

    def side(r):
        for c in ("trade_direction", "direction", "predicted_direction", "signal"):
            v = (r.get(c) or "").strip().upper()
            if v in brute.BULL_WORDS:
                return "BUY"
            if v in brute.BEAR_WORDS:
                return "SELL"
            if v in brute.NEUTRAL_WORDS:
                return "FLAT"
        mom = brute.to_double(r.get("momentum_3d"))
        return "SELL" if mom is not None and mom < 0 else "BUY"

    top = sorted(rows, key=lambda cr: (-score(cr[1]), cr[0]))[:10]
    open_codes = {p["sc_code"] for p in _rows(tables, "paper_positions") if p["status"] == "OPEN"}
    want = {}
    for code, r in top:
        close = brute.to_double(r.get("close_price"))
        if side(r) == "FLAT" or code in open_codes or close is None or not close > 0:
            continue
        q = math.floor(100000 / close)
        want[code] = (side(r), close, q, close * q, score(r))
    got = {r["sc_code"]: r for r in tracking_jobs.position_entries_job(spark, tables).collect()}
    assert set(got) == set(want)
    for code, (d, price, q, value, conf) in want.items():
        g = got[code]
        assert (g["direction"], g["quantity"], g["status"]) == (d, q, "OPEN")
        assert g["entry_date"] == newest
        assert _close(g["entry_price"], price) and _close(g["position_value"], value)
        assert _close(g["confidence_score"], conf)


def test_movers_predicted_and_coverage(spark, tables):
    import datetime as dt
    levels = brute.prediction_levels(brute.export_rows(_rows(tables, "watchlist_files")))
    predicted = {(c, d + dt.timedelta(days=1)) for d, c in levels}
    movers = tracking_jobs.big_movers_job(spark, tables).collect()
    got = {(r["trading_date"], r["sc_code"]): r
           for r in tracking_jobs.movers_predicted_job(spark, tables).collect()}
    assert len(got) == len(movers)
    per_day = {}
    for m in movers:
        g = got[(m["trading_date"], m["sc_code"])]
        hit = (m["sc_code"], m["trading_date"]) in predicted
        assert g["was_predicted"] == hit
        assert g["miss_reason"] == (None if hit else m["miss_reason"])
        per_day.setdefault(m["trading_date"], []).append((hit, abs(m["day_return_pct"])))
    cov = {r["analysis_date"]: r for r in tracking_jobs.mover_coverage_job(spark, tables).collect()}
    assert set(cov) == set(per_day)
    for d, rows in per_day.items():
        missed = [x for hit, x in rows if not hit]
        c = cov[d]
        assert c["total_big_movers"] == len(rows)
        assert c["movers_predicted"] == len(rows) - len(missed)
        assert _close(c["coverage_rate"], (len(rows) - len(missed)) / len(rows) * 100)
        assert _close(c["opportunity_cost"], sum(missed))
        assert _close(c["avg_missed_return"], sum(missed) / len(missed) if missed else 0.0)


def _round2(x: float) -> float:
    from decimal import ROUND_HALF_UP
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _phi(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def _bs(spot, strike, years, sigma, kind, rate=0.07):
    d1 = (math.log(spot / strike) + (rate + sigma * sigma / 2) * years) / (sigma * math.sqrt(years))
    d2 = d1 - sigma * math.sqrt(years)
    if kind == "CE":
        return spot * _phi(d1) - strike * math.exp(-rate * years) * _phi(d2)
    return strike * math.exp(-rate * years) * _phi(-d2) - spot * _phi(-d1)


def _last_thursday(year: int, month: int):
    import calendar
    import datetime as dt
    last = dt.date(year, month, calendar.monthrange(year, month)[1])
    return last - dt.timedelta(days=(last.weekday() - 3) % 7)


def _next_monthly_expiry(d):
    this = _last_thursday(d.year, d.month)
    if this > d:
        return this
    y, m = (d.year + 1, 1) if d.month == 12 else (d.year, d.month + 1)
    return _last_thursday(y, m)


def _band(close: float) -> float:
    for limit, step in ((100, 2.5), (250, 5.0), (500, 10.0), (1000, 20.0), (2500, 50.0)):
        if close < limit:
            return step
    return 100.0


def test_option_recommendations(spark, tables):
    exports = brute.export_rows(_rows(tables, "watchlist_files"), preference=("base", "enhanced"))
    specs = {s["nse_symbol"]: s for s in _rows(tables, "contract_specs")}
    chain = {}
    for m in _rows(tables, "symbol_map"):
        if m["variant"] == "chain":
            chain[m["sc_code"]] = min(chain.get(m["sc_code"], m["nse_symbol"]), m["nse_symbol"])
    got = {(r["as_of_date"], r["sc_code"]): r
           for r in derivatives_jobs.option_recommendations_job(spark, tables).collect()}
    want_keys = set()
    for (date, code), rec in exports.items():
        close = brute.to_double(rec.get("close_price"))
        eligible = code in chain and chain[code] in specs
        if eligible and not (close is not None and close > 0):
            continue
        want_keys.add((date, code))
        g = got[(date, code)]
        assert g["has_options"] == eligible
        if not eligible:
            assert g["option_type"] is None and g["estimated_premium"] is None
            continue
        step = _band(close)
        strike = _half_even(close / step) * step
        d = (rec.get("direction") or "").upper()
        kind = "CE" if ("BULL" in d or "BUY" in d) else "PE" if ("BEAR" in d or "SELL" in d) \
            else "STRADDLE"
        expiry = _next_monthly_expiry(date)
        years = max(((expiry - date).days - 1) / 365.0, 0.001)
        atr = brute.to_double(rec.get("atr_pct"))
        sigma = 0.25 + (2.0 if atr is None else atr) / 100.0
        legs = {k: _round2(max(_bs(close, strike, years, sigma, k), 0.05)) for k in ("CE", "PE")}
        premium = legs["CE"] + legs["PE"] if kind == "STRADDLE" else legs[kind]
        lot = specs[chain[code]]["lot_size"]
        assert (g["option_type"], g["expiry"], g["lot_size"]) == (kind, expiry, lot), (date, code)
        assert _close(g["strike"], strike) and _close(g["strike_interval"], step)
        assert abs(g["estimated_premium"] - premium) < 1e-6, (date, code)
        assert abs(g["capital_required"] - premium * lot) < 1e-6 * max(1.0, premium * lot)
    assert set(got) == want_keys


def test_trade_setups(spark, tables):
    import datetime as dt
    exports = brute.export_rows(_rows(tables, "watchlist_files"))
    strikes = derivatives_jobs.directional_strikes_job(spark, tables).collect()
    specs = _setup_specs(tables)
    want = {}
    for s in strikes:
        if s["strike_type"] not in ("ATM", "OTM") or s["option_type"] not in ("CE", "PE"):
            continue
        rec = exports[(s["as_of_date"], s["sc_code"])]
        close = brute.to_double(rec["close_price"])
        conf = next((v for v in (brute.to_double(rec.get("options_score")),
                                 brute.to_double(rec.get("combined_ml_score"))) if v is not None),
                    50.0)
        days_to_thu = (3 - s["as_of_date"].weekday()) % 7 or 7
        expiry = s["as_of_date"] + dt.timedelta(days=days_to_thu)
        days = max((expiry - s["as_of_date"]).days, 0)
        atr = brute.to_double(rec.get("atr_pct"))
        vol = 10 * (2.0 if atr is None else atr)
        k = s["strike"]
        tv = close * vol / 100 * math.sqrt(days / 365) * 0.4
        otm = max(k - close, 0) if s["option_type"] == "CE" else max(close - k, 0)
        f = otm / close
        tv = tv * (1 - 2 * f) if f < 0.5 else tv * 0.1
        intrinsic = max(close - k, 0) if s["option_type"] == "CE" else max(k - close, 0)
        premium = _round2(intrinsic + max(tv, 0.005 * close))
        lot = specs[s["sc_code"]]["lot_size"]
        rule = "AT_OPEN" if conf >= 70 else "ON_PULLBACK" if conf >= 50 else "ON_BREAKOUT"
        want[(s["as_of_date"], s["sc_code"], k, s["option_type"])] = (
            expiry, premium, premium * lot, _round2(1.5 * premium), _round2(0.5 * premium),
            conf, rule, lot)
    got = {(r["setup_date"], r["sc_code"], r["recommended_strike"], r["recommended_option_type"]): r
           for r in derivatives_jobs.trade_setups_job(spark, tables).collect()}
    assert set(got) == set(want)
    for key, (expiry, premium, risk, target, stop, conf, rule, lot) in want.items():
        g = got[key]
        assert (g["expiry_date"], g["entry_strategy"], g["lot_size"]) == (expiry, rule, lot), key
        assert abs(g["estimated_premium"] - premium) < 1e-6, (key, g["estimated_premium"], premium)
        assert _close(g["max_risk"], risk) and _close(g["confidence_score"], conf)
        assert abs(g["target_premium"] - target) < 1e-6 and abs(g["stop_loss_premium"] - stop) < 1e-6
        assert g["risk_reward_ratio"] == 1.0


def test_contract_lookup_substring_match(spark):
    from eodspark.operators.options import contract_lookup
    import datetime as dt
    # Made-up names and listed symbols for the test.
    bars = spark.createDataFrame(
        [("1", "LARSEN & TOUBRO LTD", dt.date(2024, 1, 2)),
         ("2", "ACME POWERLTD", dt.date(2024, 1, 2)),
         ("3", "  tata steel ", dt.date(2024, 1, 2)),
         ("4", "", dt.date(2024, 1, 2))],
        "sc_code string, sc_name string, trading_date date")
    specs = spark.createDataFrame(
        [("LT", 150, 0.05, 20.0, 2), ("TATASTEEL", 5500, 0.05, 1.0, 1), ("POWER", 10, 0.05, 5.0, 3)],
        "nse_symbol string, lot_size int, tick_size double, strike_interval double, priority int")
    empty_map = spark.createDataFrame([], "sc_code string, nse_symbol string, variant string")
    word = {r["sc_code"]: r["symbol"] for r in
            contract_lookup(bars, empty_map, specs, "word").collect()}
    sub = {r["sc_code"]: r["symbol"] for r in
           contract_lookup(bars, empty_map, specs, "substring").collect()}
    assert word == {"1": None, "2": None, "3": None, "4": None}
    # Substrings: "LT" inside "LTD"; "POWER" (priority 3) loses to "LT" (priority 2).
    assert sub == {"1": "LT", "2": "LT", "3": None, "4": None}


def test_median_change_is_exact_without_a_buffer_of_all_values(spark):
    from eodspark.operators.market import market_breadth

    closes = [(1, [101, 103, 103, 110]), (2, [90, 95, 120]), (None, [100, 104])]
    bars = spark.createDataFrame([(day, float(close), 100.0, 5) for day, of_day in closes for close in of_day],
                                 "trading_date int, close_price double, prev_close double, no_of_shrs long")
    found = market_breadth(bars)
    assert {r.trading_date: round(r.median_change_pct, 9) for r in found.collect()} == {1: 3.0, 2: -5.0, None: 2.0}
    assert "percentile(" not in found._jdf.queryExecution().toString()
