"""Plain-Python versions of the file loads, used as independent checks.

Each function reads the landed-file rows with ``csv``, ``zipfile`` and
``decimal`` one line at a time, the way a reader of the rules would, and
returns plain tuples.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

CURRENT = ["FININSTRMID", "FININSTRMNM", "SCTYSRS", "FININSTRMTP", "OPNPRIC", "HGHPRIC", "LWPRIC",
           "CLSPRIC", "LASTPRIC", "PRVSCLSGPRIC", "TTLTRADGVOL", "TTLNBOFTXSEXCTD", "TTLTRFVAL",
           "ISIN"]
LEGACY = ["SC_CODE", "SC_NAME", "SC_GROUP", "SC_TYPE", "OPEN", "HIGH", "LOW", "CLOSE", "LAST",
          "PREVCLOSE", "NO_OF_SHRS", "NO_TRADES", "NET_TURNOV", "ISIN_CODE"]
# Order of the bar columns the header lists above map to.
BAR = ["sc_code", "sc_name", "sc_group", "sc_type", "open_price", "high_price", "low_price",
       "close_price", "last_price", "prev_close", "no_of_shrs", "no_of_trades", "net_turnover",
       "isin_code"]
PRICES = {"open_price", "high_price", "low_price", "close_price", "last_price", "prev_close",
          "net_turnover"}
COUNTS = {"no_of_shrs", "no_of_trades"}


def _decimal(s: str) -> Decimal | None:
    if s == "":
        return Decimal("0.00")
    try:
        v = Decimal(s)
    except InvalidOperation:
        return None
    if not v.is_finite():
        return None
    return v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _count(s: str) -> int | None:
    if s == "":
        return 0
    return int(s) if re.fullmatch(r"[0-9]+", s) else None


def _rows(text: str):
    lines = text.splitlines()
    if not lines:
        return [], []
    header = [h.strip().upper() for h in next(csv.reader([lines[0]]))]
    out = []
    for i, line in enumerate(lines[1:], start=2):
        if line.strip("\r") == "":
            continue
        out.append((i, next(csv.reader([line]))))
    return header, out


def parse_bars(text: str, headers: list[str]):
    """(line_no, bar dict or None, reason or None) per data line."""
    header, rows = _rows(text)
    result = []
    for line_no, fields in rows:
        raw = {}
        for col, h in zip(BAR, headers):
            idx = header.index(h) if h in header else -1
            raw[col] = fields[idx].strip() if 0 <= idx < len(fields) else ""
        bar = dict(raw)
        bad = False
        for col in PRICES:
            bar[col] = _decimal(raw[col])
            bad |= bar[col] is None
        for col in COUNTS:
            bar[col] = _count(raw[col])
            bad |= bar[col] is None
        if raw["sc_code"] == "":
            result.append((line_no, None, "MISSING_CODE"))
        elif raw["sc_name"] == "":
            result.append((line_no, None, "MISSING_NAME"))
        elif bad:
            result.append((line_no, None, "BAD_NUMBER"))
        else:
            for col in ("sc_group", "sc_type", "isin_code"):
                bar[col] = bar[col] if bar[col] != "" else None
            result.append((line_no, bar, None))
    return result


def current_files(files):
    """(path, modified_at, trading_date, text) of current-format files."""
    out = []
    for f in files:
        if f["path"].upper().endswith(".CSV"):
            day = re.search(r"(\d{8})", f["path"].rsplit("/", 1)[-1])
            date = dt.datetime.strptime(day.group(1), "%Y%m%d").date() if day else None
            out.append((f["path"], f["modified_at"], date, f["content"].decode("utf-8")))
    return out


def legacy_files(files):
    out = []
    for f in files:
        if f["path"].upper().endswith(".ZIP"):
            day = re.search(r"(\d{8})", f["path"].rsplit("/", 1)[-1])
            date = dt.datetime.strptime(day.group(1), "%d%m%Y").date() if day else None
            with zipfile.ZipFile(io.BytesIO(f["content"])) as z:
                text = z.read(z.namelist()[0]).decode("utf-8", errors="replace")
            out.append((f["path"], f["modified_at"], date, text))
    return out


def load_new_bars(files, existing_keys: set, legacy: bool = False) -> dict:
    """New bars by key: the earliest file (then path, then line) wins; present keys skipped."""
    chosen = {}
    parsed = legacy_files(files) if legacy else current_files(files)
    for path, modified, date, text in sorted(parsed, key=lambda f: (f[1], f[0])):
        for line_no, bar, reason in parse_bars(text, LEGACY if legacy else CURRENT):
            if bar is None or date is None:
                continue
            key = (bar["sc_code"], date)
            if key in existing_keys or key in chosen:
                continue
            chosen[key] = {**bar, "trading_date": date}
    return chosen


def rejected_lines(files) -> list[tuple]:
    return [(path, line_no, reason)
            for path, _, _, text in current_files(files)
            for line_no, _, reason in parse_bars(text, CURRENT) if reason]


def export_rows(files, preference=("enhanced", "base")) -> dict:
    """Typed export rows by (run date, code), from the preferred file of each date."""
    by_date = {}
    for f in files:
        base = f["path"].rsplit("/", 1)[-1]
        kind = ("enhanced" if base.startswith("enhanced_watchlist_")
                else "base" if base.startswith("options_watchlist_") else None)
        day = re.search(r"(\d{8})", base)
        if kind not in preference or not day:
            continue
        try:
            date = dt.datetime.strptime(day.group(1), "%Y%m%d").date()
        except ValueError:
            continue
        rank = (preference.index(kind), f["path"])
        if date not in by_date or rank < by_date[date][0]:
            by_date[date] = (rank, f, kind)
    out = {}
    for date, (_, f, kind) in by_date.items():
        lines = f["content"].decode("utf-8").splitlines()
        header = [re.sub(r"\s+", "_", h.strip().lower()) for h in next(csv.reader([lines[0]]))]
        header = [{"close": "close_price", "volume_surge": "volume_ratio"}.get(h, h)
                  for h in header]
        for line in lines[1:]:
            if line.strip("\r") == "":
                continue
            fields = next(csv.reader([line]))
            rec = {h: (fields[i].strip() if i < len(fields) else "") for i, h in enumerate(header)}
            rec = {k: (v if v != "" else None) for k, v in rec.items()}
            code = rec.get("sc_code")
            if code is None or (date, code) in out:
                continue
            rec["source"] = kind
            out[(date, code)] = rec
    return out


def to_double(v):
    if v is None:
        return None
    try:
        x = float(v)
    except ValueError:
        return None
    return x


FO_DECIMALS = {"strike_price": "STRIKE_PR", "open_price": "OPEN", "high_price": "HIGH",
               "low_price": "LOW", "close_price": "CLOSE", "settle_price": "SETTLE_PR",
               "value_in_lakhs": "VAL_INLAKH"}
FO_COUNTS = {"contracts": "CONTRACTS", "open_interest": "OPEN_INT", "change_in_oi": "CHG_IN_OI"}
FO_MEASURES = ["open_price", "high_price", "low_price", "close_price", "settle_price",
               "contracts", "value_in_lakhs", "open_interest", "change_in_oi"]
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _expiry(s: str):
    for fmt in ("%d-%b-%Y", "%d-%B-%Y"):
        try:
            return dt.datetime.strptime(s.strip().title(), fmt).date()
        except ValueError:
            pass
    return None


def contract_file_rows(files):
    """(modified_at, path, line_no, row dict) of every accepted derivatives line."""
    out = []
    for f in files:
        base = f["path"].rsplit("/", 1)[-1]
        m = re.match(r"(?i)fo(\d{2})([a-z]{3})(\d{4})bhav", base)
        if not m:
            continue
        date = dt.date(int(m.group(3)), MONTHS.index(m.group(2).upper()) + 1, int(m.group(1)))
        with zipfile.ZipFile(io.BytesIO(f["content"])) as z:
            members = [n for n in z.namelist() if n.lower().endswith(".csv")]
            if not members:
                continue
            text = z.read(members[0]).decode("utf-8", errors="replace")
        header, rows = _rows(text)
        for line_no, fields in rows:
            raw = {h: (fields[i].strip() if i < len(fields) else "") for i, h in enumerate(header)}
            row = {"trading_date": date}
            bad = False
            for c, h in FO_DECIMALS.items():
                row[c] = _decimal(raw.get(h, ""))
                bad |= row[c] is None
            for c, h in FO_COUNTS.items():
                v = raw.get(h, "")
                row[c] = 0 if v == "" else (int(v) if re.fullmatch(r"-?[0-9]+", v) else None)
                bad |= row[c] is None
            if bad:
                continue
            for c, h in (("instrument", "INSTRUMENT"), ("symbol", "SYMBOL"),
                         ("option_type", "OPTION_TYP")):
                row[c] = raw.get(h) or None
            row["expiry_date"] = _expiry(raw.get("EXPIRY_DT", ""))
            out.append((f["modified_at"], f["path"], line_no, row))
    return out


def merge_contracts(existing: list[dict], files) -> dict:
    """Contract table after the merge, by key (NULL expiry equal to NULL)."""
    def key(r):
        return (r["trading_date"], r["symbol"], r["expiry_date"], r["strike_price"],
                r["option_type"])

    def rank(r):
        return (r["loaded_at"], r["open_interest"] or 0, r["contracts"] or 0,
                r["settle_price"] or Decimal(0))

    table = {}
    for r in existing:
        k = key(r)
        if k not in table or rank(r) > rank(table[k]):
            table[k] = r
    table = {k: dict(v) for k, v in table.items()}
    latest = {}
    for modified, path, line_no, row in sorted(contract_file_rows(files),
                                               key=lambda x: (x[0], x[1], x[2])):
        latest[key(row)] = row
    for k, row in latest.items():
        if k in table:
            table[k].update({c: row[c] for c in FO_MEASURES})
        else:
            table[k] = row
    return table


BULL_WORDS = {"BULLISH", "BUY", "LONG", "UP"}
BEAR_WORDS = {"BEARISH", "SELL", "SHORT", "DOWN"}
NEUTRAL_WORDS = {"NEUTRAL", "NEUTRAL/WAIT", "WAIT"}


def signal_direction(rec: dict) -> str:
    for c in ("direction", "predicted_direction", "signal"):
        v = (rec.get(c) or "").strip().upper()
        if v in BULL_WORDS:
            return "BULLISH"
        if v in BEAR_WORDS:
            return "BEARISH"
        if v in NEUTRAL_WORDS:
            return "NEUTRAL"
    rsi = to_double(rec.get("rsi"))
    if rsi is not None and rsi > 70:
        return "BEARISH"
    if rsi is not None and rsi < 30:
        return "BULLISH"
    mom = to_double(rec.get("momentum_3d"))
    if mom is not None:
        return "BULLISH" if mom > 0 else "BEARISH"
    return "BULLISH"


def signal_score(rec: dict) -> float:
    for c in ("options_score", "combined_score", "combined_ml_score", "confidence_score", "score"):
        v = to_double(rec.get(c))
        if v is not None:
            return v
    return 50.0


LEVELS = {"BULLISH": ("1.03", "0.98"), "BEARISH": ("0.97", "1.02"), "NEUTRAL": ("1.02", "0.98")}


def prediction_levels(exports: dict) -> dict:
    out = {}
    for (date, code), rec in exports.items():
        close = to_double(rec.get("close_price"))
        if not code.strip() or close is None or not close > 0:
            continue
        entry = Decimal(repr(close)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        d = signal_direction(rec)
        up, down = LEVELS[d]
        out[(date, code)] = {
            "direction": d, "entry": entry,
            "target": (entry * Decimal(up)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP),
            "stop": (entry * Decimal(down)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP),
            "score": signal_score(rec), "strategy": rec.get("strategy_type") or "MOMENTUM"}
    return out


def prediction_outcomes(levels: dict, bars: dict, horizons=(1, 3, 5)) -> dict:
    """Outcomes by (prediction_date, code, h); ``bars`` maps (code, date) to a bar row."""
    out = {}
    for (date, code), p in levels.items():
        if date.weekday() >= 5:
            continue
        for h in horizons:
            bar = bars.get((code, date + dt.timedelta(days=h)))
            if bar is None:
                continue
            e = float(p["entry"])
            c, hi, lo = (None if bar[k] is None else float(bar[k])
                         for k in ("close_price", "high_price", "low_price"))
            bull = p["direction"] == "BULLISH"

            def gain(x):
                if x is None:
                    return None
                return (x - e) / e * 100 if bull else (e - x) / e * 100
            correct = None if c is None else (c > e if bull else c < e)
            target = float(p["target"])
            stop = float(p["stop"])
            if bull:
                t_hit = None if hi is None else hi >= target
                s_hit = None if lo is None else lo <= stop
                best, worst = gain(hi), gain(lo)
            else:
                t_hit = None if lo is None else lo <= target
                s_hit = None if hi is None else hi >= stop
                best, worst = gain(lo), gain(hi)
            out[(date, code, h)] = {"correct": correct, "target_hit": t_hit, "stop_hit": s_hit,
                                    "max_gain": best, "max_loss": worst, "close_gain": gain(c),
                                    "evaluation_date": bar["trading_date"]}
    return out


def accuracy_summaries(levels: dict, outcomes: dict, bar_dates, days: int = 30) -> dict:
    """Per summary date: counts, accuracies, rates, score buckets and best strategy."""
    out = {}
    for s in sorted(set(bar_dates)):
        rows = [(k, p) for k, p in levels.items() if s - dt.timedelta(days=days) <= k[0] <= s]
        if not rows:
            continue

        def known(k, h):
            o = outcomes.get((k[0], k[1], h))
            return o if o is not None and o["evaluation_date"] <= s else None
        rec = {"total": len(rows)}
        res = {h: [known(k, h) for k, _ in rows] for h in (1, 3, 5)}
        rec["evaluated"] = sum(1 for o in res[1] if o is not None and o["correct"] is not None)
        for h in (1, 3, 5):
            vals = [o["correct"] for o in res[h] if o is not None and o["correct"] is not None]
            rec[f"correct_{h}"] = sum(1 for v in vals if v)
            rec[f"n_{h}"] = len(vals)
            rec[f"acc_{h}"] = rec[f"correct_{h}"] / len(vals) * 100 if vals else 0.0
        both = [o for o in res[1] if o is not None and o["target_hit"] is not None
                and o["stop_hit"] is not None]
        rec["targets"] = sum(o["target_hit"] for o in both) / len(both) * 100 if both else 0.0
        rec["stops"] = sum(o["stop_hit"] for o in both) / len(both) * 100 if both else 0.0
        buckets = {"high": lambda x: x > 70, "medium": lambda x: 50 <= x <= 70,
                   "low": lambda x: x < 50}
        scored = [(p, o) for (k, p), o in zip(rows, res[1])
                  if o is not None and o["correct"] is not None]
        for name, test in buckets.items():
            b = [o["correct"] for p, o in scored if p["score"] is not None and test(p["score"])]
            rec[name] = sum(b) / len(b) * 100 if b else 0.0
        by_strategy = {}
        for p, o in scored:
            if p["strategy"] is not None:
                by_strategy.setdefault(p["strategy"], []).append(o["correct"])
        if by_strategy:
            accs = {k: sum(v) / len(v) * 100 for k, v in by_strategy.items()}
            best = sorted(accs.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        else:
            best = ("UNKNOWN", 0.0)
        rec["best"] = best
        out[s] = rec
    return out
