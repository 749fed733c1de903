"""Derivative eligibility, strikes, expiries and model-priced option tables.

Lookups (symbol map, contract specs) are caller-supplied dimension tables. They
are joined by key and left to the planner, which broadcasts them when their
measured size is below the broadcast threshold; nothing assumes they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions.calendar import distinct_dates, last_thursday, nearest_monthly_expiry, \
    nth_thursday_after
from eodspark.functions.keys import one_row_per_key
from eodspark.functions.pricing import atm_strike, bs_years_to_expiry, heuristic_premium, \
    implied_volatility, ladder_interval, with_black_scholes, with_option_value
from eodspark.session import shared_dir
from eodspark.sources.contracts import reduce_contracts

DEFAULT_LOT = 100
DEFAULT_TICK = 0.05
DEFAULT_INTERVAL = 50.0
LADDER_STEPS = 5
CHAIN_SIGMA = 0.25
#: Columns of the trading sheet and the header that each has in its file.
TRADING_SHEET = {"nse_symbol": "Symbol", "direction": "Direction", "spot_price": "Spot",
                 "recommended_option_type": "Option", "recommended_strike": "Strike",
                 "strike_type": "Type", "expiry_date": "Expiry", "lot_size": "Lot",
                 "estimated_premium": "Premium (Est)", "max_risk": "Max Risk",
                 "target_premium": "Target", "stop_loss_premium": "Stop Loss",
                 "risk_reward_ratio": "R:R", "confidence_score": "Confidence"}


def mapped_symbols(symbol_map: DataFrame, variant: str) -> DataFrame:
    """(sc_code, nse_symbol) of one map variant; one symbol per code."""
    return (symbol_map.where(F.col("variant") == variant)
            .groupBy("sc_code").agg(F.min("nse_symbol").alias("nse_symbol")))


def specs(contract_specs: DataFrame) -> DataFrame:
    return contract_specs.select("nse_symbol", "lot_size", "tick_size", "strike_interval",
                                 "priority")


def fno_codes(symbol_map: DataFrame, contract_specs: DataFrame, variant: str) -> DataFrame:
    """Codes whose mapped symbol of the variant has contract specs, with the specs."""
    return mapped_symbols(symbol_map, variant).join(specs(contract_specs), "nse_symbol")


def latest_names(bars: DataFrame) -> DataFrame:
    return bars.groupBy("sc_code").agg(F.max_by("sc_name", "trading_date").alias("sc_name"))


def name_tokens(name: Column) -> Column:
    """Distinct whole words of an upper-cased name (split at non-letters and non-digits)."""
    return F.array_distinct(F.split(F.upper(F.trim(name)), r"[^\p{L}\p{N}]+"))


def name_substrings(codes: DataFrame, listed: DataFrame) -> DataFrame:
    """(sc_code, word) for every substring of the upper-cased trimmed name whose length
    is the length of some listed symbol.

    The set of symbol lengths is a scalar subquery (a handful of values), so the
    substrings can be matched with an equi-join instead of testing every
    (code, symbol) pair.
    """
    lengths = listed.agg(F.array_sort(F.collect_set(F.length("nse_symbol")))).scalar()
    per_length = codes.select("sc_code", F.upper(F.trim(F.col("sc_name"))).alias("_name"),
                              F.explode(lengths).alias("_n"))
    name, n = F.col("_name"), F.col("_n")
    starts = F.when(F.length(name) >= n, F.sequence(F.lit(1), F.length(name) - n + 1)) \
              .otherwise(F.array().cast("array<int>"))
    pieces = F.transform(starts, lambda i: F.substring(name, i, n))
    return per_length.select("sc_code", F.explode(pieces).alias("word")).distinct()


def contract_lookup(bars: DataFrame, symbol_map: DataFrame, contract_specs: DataFrame,
                    match: str = "word") -> DataFrame:
    """Per code: derivative symbol (map first, else a listed symbol named in the name),
    eligibility and contract specs with defaults.

    ``match='word'`` looks for a listed symbol among the name's whole words;
    ``match='substring'`` accepts it anywhere in the name (which also matches
    short symbols inside longer words). Either way the name match is an
    equi-join of name pieces with listed symbols, so its cost is linear in the
    pieces rather than codes x symbols.
    """
    codes = latest_names(bars)
    mapped = mapped_symbols(symbol_map, "setup").withColumnRenamed("nse_symbol", "map_symbol")
    sp = specs(contract_specs)
    if match == "word":
        words = codes.select("sc_code", F.explode(name_tokens(F.col("sc_name"))).alias("word"))
    elif match == "substring":
        words = name_substrings(codes, sp)
    else:
        raise ValueError(f"match must be 'word' or 'substring', not {match!r}")
    by_name = (words.join(sp.select(F.col("nse_symbol").alias("word"), "priority"), "word")
               .groupBy("sc_code")
               .agg(F.min_by("word", F.struct("priority", "word")).alias("name_symbol")))
    df = codes.join(mapped, "sc_code", "left").join(by_name, "sc_code", "left")
    df = df.withColumns({
        "symbol": F.coalesce("map_symbol", "name_symbol"),
        "match": F.when(F.col("map_symbol").isNotNull(), F.lit("MAP"))
                  .when(F.col("name_symbol").isNotNull(), F.lit("NAME")).otherwise(F.lit("NONE")),
    })
    df = df.join(sp.withColumnRenamed("nse_symbol", "symbol").drop("priority"), "symbol", "left")
    eligible = F.col("lot_size").isNotNull()
    return df.select(
        "sc_code", "sc_name", "symbol", "match", eligible.alias("is_fno"),
        F.when(eligible, F.col("lot_size")).otherwise(F.lit(DEFAULT_LOT)).cast("int")
         .alias("lot_size"),
        F.when(eligible, F.col("tick_size")).otherwise(F.lit(DEFAULT_TICK)).alias("tick_size"),
        F.when(eligible, F.col("strike_interval")).otherwise(F.lit(DEFAULT_INTERVAL))
         .alias("strike_interval"))


def letter_pieces(text: Column) -> Column:
    """The distinct runs of three neighbouring letters, whatever else stands between them."""
    letters = F.regexp_replace(F.upper(text), r"[^\p{L}]", "")
    starts = F.when(F.length(letters) >= 3, F.sequence(F.lit(1), F.length(letters) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(letters, i, F.lit(3))))


def symbol_suggestions(bars: DataFrame, symbol_map: DataFrame, contract_specs: DataFrame,
                       least_fifths: int = 3) -> DataFrame:
    """Symbols that unmapped codes may belong to, also if a name is misspelt, shortened or run together.

    The similarity is the share of a symbol's letter pieces that the name has; ``least_fifths`` of
    it must be reached. A name that has so many of a symbol's pieces has at least one of its rarest
    few, whichever are missing. So names meet symbols in an equi-join on those rarest pieces
    only, and just the pairs found are compared in full.
    """
    names = (latest_names(bars).join(symbol_map.select("sc_code").distinct(), "sc_code", "left_anti")
             .withColumn("_pieces", letter_pieces(F.col("sc_name"))))
    of_names = names.select("sc_code", F.explode("_pieces").alias("piece"))
    symbols = contract_specs.select("nse_symbol", "priority", letter_pieces(F.col("nse_symbol")).alias("_own"))
    known = symbols.select("nse_symbol", F.size("_own").alias("_n"), F.explode("_own").alias("piece"))
    seen = of_names.join(known.select("piece").distinct(), "piece", "left_semi").groupBy("piece").agg(F.count(F.lit(1)).alias("_names"))
    rarest = Window.partitionBy("nse_symbol").orderBy(F.coalesce("_names", F.lit(0)), "piece")
    needed = F.ceil(F.col("_n") * least_fifths / 5)
    rare = (known.join(seen, "piece", "left").withColumn("_place", F.row_number().over(rarest))
            .where(F.col("_place") <= F.col("_n") - needed + 1).select("nse_symbol", "piece"))
    pairs = of_names.join(rare, "piece").select("sc_code", "nse_symbol").distinct()
    shared, size = F.size(F.array_intersect("_pieces", "_own")), F.size("_own")
    best = Window.partitionBy("sc_code").orderBy(F.desc("similarity"), F.desc("_size"), "priority", "nse_symbol")
    return (pairs.join(names, "sc_code").join(symbols, "nse_symbol").where(5 * shared >= least_fifths * size)
            .select("sc_code", "sc_name", "nse_symbol", (shared / size).alias("similarity"), size.alias("_size"), "priority")
            .withColumn("rank", F.row_number().over(best)).drop("_size", "priority"))


def monthly_expiries(bars: DataFrame, months: int = 3) -> DataFrame:
    """Per as-of date: last Thursdays of this and the next months, strictly after it."""
    dates = distinct_dates(bars, "trading_date", "as_of_date")
    d = F.col("as_of_date")
    candidates = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(months - 1)),
                    lambda i: last_thursday(F.add_months(F.trunc(d, "month"), i))),
        lambda e: e > d)
    return dates.select("as_of_date", F.posexplode(candidates).alias("n", "expiry")) \
                .select("as_of_date", (F.col("n") + 1).cast("int").alias("n"), "expiry")


def weekly_expiries(bars: DataFrame, num_expiries: int = 2) -> DataFrame:
    """Per as-of date: the next ``num_expiries`` Thursdays strictly after it."""
    dates = distinct_dates(bars, "trading_date", "as_of_date")
    return dates.select("as_of_date",
                        F.explode(F.sequence(F.lit(1), F.lit(num_expiries))).alias("n")) \
                .select("as_of_date", F.col("n").cast("int").alias("n"),
                        nth_thursday_after(F.col("as_of_date"), F.col("n")).alias("expiry"))


def underlying_spots(bars: DataFrame, symbol_map: DataFrame, contract_specs: DataFrame) -> DataFrame:
    """Per trading date and F&O code (chain map, listed symbol): close as spot, > 0."""
    codes = fno_codes(symbol_map, contract_specs, "chain").select("sc_code", "nse_symbol")
    px = (bars.where(F.col("close_price") > 0)
          .select("sc_code", "trading_date", F.col("close_price").cast("double").alias("spot")))
    px = one_row_per_key(px.join(codes, "sc_code", "left_semi"), ["sc_code", "trading_date"])
    return px.join(codes, "sc_code")


def strike_ladder(bars: DataFrame, symbol_map: DataFrame, contract_specs: DataFrame,
                  steps: int = LADDER_STEPS) -> DataFrame:
    spots = underlying_spots(bars, symbol_map, contract_specs)
    interval = ladder_interval(F.col("spot"))
    df = spots.withColumn("strike_interval", interval) \
              .withColumn("atm_strike", atm_strike(F.col("spot"), F.col("strike_interval")))
    df = df.withColumn("k", F.explode(F.sequence(F.lit(-steps), F.lit(steps)))) \
           .withColumn("strike", F.col("atm_strike") + F.col("k") * F.col("strike_interval")) \
           .where(F.col("strike") > 0)
    return df.select(
        "trading_date", "sc_code", "nse_symbol", "spot", "strike_interval", "atm_strike", "strike",
        (F.col("strike") == F.col("atm_strike")).alias("is_atm"),
        F.when(F.col("strike") < F.col("spot"), "ITM").otherwise("OTM").alias("call_moneyness"),
        F.when(F.col("strike") > F.col("spot"), "ITM").otherwise("OTM").alias("put_moneyness"))


def option_chain(bars: DataFrame, symbol_map: DataFrame, contract_specs: DataFrame,
                 sigma: float = CHAIN_SIGMA) -> DataFrame:
    """Model-priced call and put per ladder strike for the nearest monthly expiry."""
    ladder = strike_ladder(bars, symbol_map, contract_specs)
    expiry = nearest_monthly_expiry(F.col("trading_date"))
    df = ladder.withColumn("expiry", expiry) \
               .withColumn("_t", bs_years_to_expiry(F.col("expiry"), F.col("trading_date")))
    vol = F.lit(sigma)
    df = with_black_scholes(df, "call_premium", F.col("spot"), F.col("strike"), F.col("_t"), vol,
                            F.lit("CE"))
    df = with_black_scholes(df, "put_premium", F.col("spot"), F.col("strike"), F.col("_t"), vol,
                            F.lit("PE"))
    return df.select(
        "trading_date", "sc_code", F.col("nse_symbol").alias("symbol"), "expiry", "strike",
        "call_premium", "put_premium", vol.alias("call_iv"), vol.alias("put_iv"), "is_atm",
        F.when(F.col("is_atm"), "ATM").when(F.col("strike") < F.col("spot"), "ITM")
         .otherwise("OTM").alias("moneyness"))


def symbol_spots(bars: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Per date and derivatives symbol the close, above 0, of the smallest 'chain' map code with one."""
    return (bars.where(F.col("close_price") > 0).join(mapped_symbols(symbol_map, "chain"), "sc_code")
            .groupBy("trading_date", F.col("nse_symbol").alias("symbol"))
            .agg(F.min_by(F.col("close_price").cast("double"), "sc_code").alias("spot")))


def listed_option_rows(fo_contracts: DataFrame, bars: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Distinct listed option contracts with the underlying's close as spot.

    The spot table is one row per (date, symbol); the planner broadcasts it
    when small and otherwise shuffles with skew splitting enabled, because a
    single index symbol can hold a large share of the contracts.
    """
    opts = (fo_contracts
            .where(F.col("option_type").isin("CE", "PE") & F.col("expiry_date").isNotNull())
            .select("trading_date", "symbol", "expiry_date", "strike_price", "option_type")
            .dropDuplicates())
    return opts.join(symbol_spots(bars, symbol_map), ["trading_date", "symbol"])


def implied_volatilities(contracts: DataFrame, bars: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """The volatility that explains the close of every traded option with a known spot.

    ``contracts`` has one row per key. A price that no volatility explains, such as one below
    intrinsic value, keeps its row with a NULL volatility.
    """
    rows = (contracts.where(F.col("option_type").isin("CE", "PE") & F.col("expiry_date").isNotNull()
                            & (F.col("strike_price") > 0) & (F.col("close_price") > 0))
            .join(symbol_spots(bars, symbol_map), ["trading_date", "symbol"]))
    years = bs_years_to_expiry(F.col("expiry_date"), F.col("trading_date"))
    return rows.select(
        "trading_date", "symbol", "expiry_date", "strike_price", "option_type", "spot", "close_price",
        implied_volatility(F.col("close_price").cast("double"), "spot", F.col("strike_price").cast("double"),
                           years, F.col("option_type") == "CE").alias("implied_vol"))


CURVE_POINTS = 4
LEAST_VOLATILITY = 0.01


def _moments(points: DataFrame) -> DataFrame:
    """Sums over each curve's points, which merge across partitions, and the least squares of them.

    The parabola a + b x + c x^2 solves three linear equations in the sums (by Cramer's rule). Points
    lie on both sides of x = 0, which keeps the equations well apart.
    """
    x, y = F.col("x"), F.col("implied_vol")
    sums = points.groupBy("trading_date", "symbol", "expiry_date").agg(
        F.count(F.lit(1)).alias("points"), F.count_if(F.col("option_type") == "CE").alias("_calls"),
        F.min("x").alias("_low"), F.max("x").alias("_high"),
        *(F.sum(F.pow(x, F.lit(k))).alias(f"_s{k}") for k in range(1, 5)),
        *(F.sum(y * F.pow(x, F.lit(k))).alias(f"_t{k}") for k in range(3)))
    n = F.col("points").cast("double")
    s1, s2, s3, s4, t0, t1, t2 = (F.col(c) for c in ("_s1", "_s2", "_s3", "_s4", "_t0", "_t1", "_t2"))
    whole = n * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s2 * s3) + s2 * (s1 * s3 - s2 * s2)
    a = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - t2 * s3) + s2 * (t1 * s3 - t2 * s2)
    b = n * (t1 * s4 - t2 * s3) - t0 * (s1 * s4 - s2 * s3) + s2 * (s1 * t2 - s2 * t1)
    c = n * (s2 * t2 - s3 * t1) - s1 * (s1 * t2 - s2 * t1) + t0 * (s1 * s3 - s2 * s2)
    return (sums.where((F.col("points") >= CURVE_POINTS) & F.col("_calls").between(1, F.col("points") - 1))
            .select("trading_date", "symbol", "expiry_date", "points", "_low", "_high",
                    *(F.try_divide(v, whole).alias(k) for k, v in (("_a", a), ("_b", b), ("_c", c)))))


def curve_volatility(x: Column) -> Column:
    """The volatility of a curve (``_a``, ``_b``, ``_c``) at the logarithm of strike over spot."""
    return F.col("_a") + F.col("_b") * x + F.col("_c") * x * x


def volatility_curves(contracts: DataFrame, bars: DataFrame, symbol_map: DataFrame,
                      flat: float = CHAIN_SIGMA) -> DataFrame:
    """Per date, symbol and expiry the volatility that the market pays at each strike, as a parabola.

    It is fitted to the out-of-the-money options of a day, at least four with calls and puts among
    them, and tried on the same expiry's options of the next session: how far do prices with the
    curve's volatility and with ``flat`` lie from those paid? ``contracts`` has one row per key.
    """
    shared_dir(contracts.sparkSession)
    strike = F.col("strike_price").cast("double")
    is_out = F.when(F.col("option_type") == "CE", strike >= F.col("spot")).otherwise(strike < F.col("spot"))
    # Solving for the volatility is the costly step, and its rows serve both the fit and the check.
    points = (implied_volatilities(contracts, bars, symbol_map).where(F.col("implied_vol").isNotNull() & is_out)
              .withColumn("x", F.log(strike / F.col("spot"))).checkpoint())
    curves = _moments(points)
    days = distinct_dates(contracts)  # bounded by the calendar
    days = days.select("trading_date", F.lead("trading_date").over(Window.orderBy("trading_date")).alias("_next"))
    next_points = points.select(F.col("trading_date").alias("_next"), "symbol", "expiry_date", "strike_price", "option_type",
                                "spot", "close_price", "x")
    tried = (curves.join(F.broadcast(days), "trading_date").join(next_points, ["_next", "symbol", "expiry_date"])
             .withColumn("_sigma", F.greatest(curve_volatility(F.col("x")), F.lit(LEAST_VOLATILITY))))
    years = bs_years_to_expiry(F.col("expiry_date"), F.col("_next"))
    for name, sigma in (("_curved", F.col("_sigma")), ("_flat", F.lit(flat))):
        tried = with_option_value(tried, name, F.col("spot"), strike, years, sigma, F.col("option_type"))
    paid, key = F.col("close_price").cast("double"), ["trading_date", "symbol", "expiry_date"]
    errors = tried.groupBy(*key).agg(F.count(F.lit(1)).alias("checked"), F.avg(F.abs(F.col("_curved") - paid)).alias("curve_error"),
                                     F.avg(F.abs(F.col("_flat") - paid)).alias("flat_error"))
    return curves.join(errors, key, "left").select(
        *key, "points", curve_volatility(F.col("_low")).alias("low_vol"), F.col("_a").alias("atm_vol"),
        curve_volatility(F.col("_high")).alias("high_vol"), F.coalesce("checked", F.lit(0)).cast("long").alias("checked"),
        "curve_error", "flat_error")


def black_scholes_prices(fo_contracts: DataFrame, bars: DataFrame, symbol_map: DataFrame,
                         sigma: float = CHAIN_SIGMA) -> DataFrame:
    rows = listed_option_rows(fo_contracts, bars, symbol_map)
    t = bs_years_to_expiry(F.col("expiry_date"), F.col("trading_date"))
    priced = with_black_scholes(rows, "model_price", F.col("spot"),
                                F.col("strike_price").cast("double"), t, F.lit(sigma),
                                F.col("option_type"))
    return priced.select("trading_date", "symbol", "expiry_date", "strike_price", "option_type",
                         "spot", "model_price")


def heuristic_prices(fo_contracts: DataFrame, bars: DataFrame, symbol_map: DataFrame,
                     vol_pct: float = 20.0) -> DataFrame:
    rows = listed_option_rows(fo_contracts, bars, symbol_map)
    days = F.datediff("expiry_date", "trading_date")
    return rows.select(
        "trading_date", "symbol", "expiry_date", "strike_price", "option_type", "spot",
        heuristic_premium(F.col("spot"), F.col("strike_price").cast("double"), days,
                          F.lit(vol_pct), F.col("option_type")).alias("model_price"))


def resolved_direction(raw: Column, momentum: Column) -> Column:
    """Upper-cased trimmed direction; blank means the sign of momentum."""
    d = F.upper(F.trim(raw))
    return F.when(d.isNull() | (d == ""),
                  F.when(momentum > 0, F.lit("BULLISH")).otherwise(F.lit("BEARISH"))) \
            .otherwise(d)


def directional_strikes(exports: DataFrame, symbol_map: DataFrame,
                        contract_specs: DataFrame) -> DataFrame:
    """ATM, OTM and OTM2 strikes on the signal's side (one CE+PE ATM row otherwise)."""
    codes = fno_codes(symbol_map, contract_specs, "setup")
    df = exports.drop("nse_symbol").where(F.col("close_price") > 0).join(codes, "sc_code")
    df = df.withColumns({
        "resolved_direction": resolved_direction(F.col("direction"), F.col("momentum_3d")),
        "atm": atm_strike(F.col("close_price"), F.col("strike_interval")),
    })
    d = F.col("resolved_direction")
    step = F.when(d == "BULLISH", 1.0).when(d == "BEARISH", -1.0)
    legs = F.when(step.isNotNull(), F.array(*[
        F.struct(F.lit(label).alias("strike_type"), F.lit(i).alias("i"))
        for i, label in enumerate(["ATM", "OTM", "OTM2"])
    ])).otherwise(F.array(F.struct(F.lit("ATM").alias("strike_type"), F.lit(0).alias("i"))))
    df = df.withColumn("leg", F.explode(legs))
    strike = F.col("atm") + F.coalesce(step, F.lit(0.0)) * F.col("leg.i") * F.col("strike_interval")
    df = df.withColumns({
        "strike_type": F.col("leg.strike_type"),
        "option_type": F.when(d == "BULLISH", "CE").when(d == "BEARISH", "PE")
                        .otherwise("CE+PE"),
        "strike": strike,
    })
    return df.withColumn(
        "moneyness_pct",
        F.when(F.col("strike_type") == "ATM", F.lit(0.0))
         .otherwise(F.abs(F.col("strike") - F.col("close_price")) / F.col("close_price") * 100.0))


def entry_rule(confidence: Column) -> Column:
    return F.when(confidence >= 70, "AT_OPEN").when(confidence >= 50, "ON_PULLBACK") \
            .otherwise("ON_BREAKOUT")


def trade_setups(exports: DataFrame, symbol_map: DataFrame, contract_specs: DataFrame,
                 target_mult: float = 1.5, stop_mult: float = 0.5) -> DataFrame:
    """ATM and first OTM weekly setups per signal on an F&O code, by confidence."""
    strikes = directional_strikes(exports, symbol_map, contract_specs) \
        .where(F.col("strike_type").isin("ATM", "OTM") & F.col("option_type").isin("CE", "PE"))
    confidence = F.coalesce("options_score", "combined_ml_score", F.lit(50.0))
    expiry = nth_thursday_after(F.col("as_of_date"), 1)
    atr = F.coalesce(F.col("atr_pct"), F.lit(2.0))
    df = strikes.withColumns({"confidence_score": confidence, "expiry_date": expiry})
    df = df.withColumn("estimated_premium", heuristic_premium(
        F.col("close_price"), F.col("strike"), F.datediff("expiry_date", "as_of_date"),
        atr * 10.0, F.col("option_type")))
    p = F.col("estimated_premium")
    return df.select(
        F.col("as_of_date").alias("setup_date"), "sc_code", "nse_symbol",
        F.col("close_price").alias("spot_price"), F.col("resolved_direction").alias("direction"),
        "confidence_score", F.col("option_type").alias("recommended_option_type"),
        F.col("strike").alias("recommended_strike"), "strike_type", "expiry_date",
        F.col("lot_size").cast("int").alias("lot_size"), "estimated_premium",
        (p * F.col("lot_size")).alias("max_risk"),
        F.round(p * target_mult, 2).alias("target_premium"),
        F.round(p * stop_mult, 2).alias("stop_loss_premium"),
        F.round(F.try_divide(p * target_mult - p, p - p * stop_mult), 2).alias("risk_reward_ratio"),
        entry_rule(F.col("confidence_score")).alias("entry_strategy"))


def trading_sheets(setups: DataFrame) -> DataFrame:
    """One sheet for each setup date: its setups with their 1-based ``position``, best confidence first."""
    best_first = Window.partitionBy("setup_date").orderBy(
        F.desc("confidence_score"), F.desc("risk_reward_ratio"), "sc_code", "strike_type")
    return setups.withColumn("position", F.row_number().over(best_first)) \
                 .select("setup_date", "position", *TRADING_SHEET)


def setup_outcomes(setups: DataFrame, fo_contracts: DataFrame) -> DataFrame:
    """What the option of each setup traded at in the next session, against its target, stop and estimate.

    The contract has the setup's symbol, type and strike and the earliest expiry on or after the
    setup's. Without a next session the status is PENDING, without a contract NOT_LISTED, without
    an opening price NOT_TRADED; only TRADED rows have prices. Only contracts that a setup names
    are reduced and sorted out.
    """
    # One row for each day, so the window and the broadcast are bounded by the calendar.
    days = (setups.select("setup_date", F.lit(None).cast("date").alias("session"))
            .union(fo_contracts.select("trading_date", "trading_date")).groupBy("setup_date").agg(F.max("session").alias("session")))
    later = Window.orderBy("setup_date").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("setup_date", F.min("session").over(later).alias("session_date"))
    named = ["session_date", "nse_symbol", "recommended_option_type", "_strike"]
    rows = (setups.join(F.broadcast(days), "setup_date", "left")
            .withColumn("_strike", F.col("recommended_strike").try_cast("decimal(15,2)")))
    key = ["trading_date", "symbol", "option_type", "strike_price"]
    wanted = rows.select(*(F.col(a).alias(b) for a, b in zip(named, key)), F.col("expiry_date").alias("_from")).distinct()
    listed = (reduce_contracts(fo_contracts.join(wanted.select(*key).distinct(), key, "left_semi"))
              .join(wanted, key).where(F.col("expiry_date") >= F.col("_from")).groupBy(*key, "_from")
              .agg(F.min_by(F.struct("expiry_date", "open_price", "high_price", "low_price", "close_price"),
                            "expiry_date").alias("c"))
              .select(*(F.col(b).alias(a) for a, b in zip(named, key)), F.col("_from").alias("expiry_date"), "c"))
    status = (F.when(F.col("session_date").isNull(), "PENDING").when(F.col("c").isNull(), "NOT_LISTED")
              .when(F.coalesce("c.open_price", F.lit(0)) == 0, "NOT_TRADED").otherwise("TRADED"))
    paid = F.col("entry_premium").cast("double")

    def traded(value: Column) -> Column:
        return F.when(F.col("status") == "TRADED", value)

    return (rows.join(listed, [*named, "expiry_date"], "left").withColumn("status", status)
            .withColumn("entry_premium", traded(F.col("c.open_price")))
            .select("setup_date", "sc_code", "recommended_strike", "recommended_option_type", "nse_symbol",
                    "session_date", F.col("c.expiry_date").alias("listed_expiry"), "status", "entry_premium",
                    traded(2 * F.col("c.high_price") >= 3 * F.col("entry_premium")).alias("target_hit"),
                    traded(2 * F.col("c.low_price") <= F.col("entry_premium")).alias("stop_hit"),
                    traded((F.col("c.close_price").cast("double") - paid) / paid * 100.0).alias("close_gain_pct"),
                    traded((F.col("estimated_premium") - paid) / paid * 100.0).alias("estimate_error_pct")))


def option_recommendations(exports: DataFrame, symbol_map: DataFrame,
                           contract_specs: DataFrame) -> DataFrame:
    """One ATM call, put or straddle per exported row; non-F&O rows kept without options."""
    codes = fno_codes(symbol_map, contract_specs, "chain").select(
        "sc_code", F.col("nse_symbol").alias("_sym"), F.col("lot_size").alias("_lot"))
    df = exports.join(codes, "sc_code", "left").withColumn("has_options", F.col("_sym").isNotNull())
    df = df.where(~F.col("has_options") | (F.col("close_price") > 0))
    spot = F.col("close_price")
    interval = ladder_interval(spot)
    upper = F.upper(F.coalesce(F.col("direction"), F.lit("")))
    kind = F.when(upper.contains("BULL") | upper.contains("BUY"), "CE") \
            .when(upper.contains("BEAR") | upper.contains("SELL"), "PE").otherwise("STRADDLE")
    sigma = F.lit(0.25) + F.coalesce(F.col("atr_pct"), F.lit(2.0)) / 100.0
    expiry = nearest_monthly_expiry(F.col("as_of_date"))
    df = df.withColumns({
        "_interval": interval, "_kind": kind, "_expiry": expiry,
        "_t": bs_years_to_expiry(expiry, F.col("as_of_date")), "_sigma": sigma})
    df = df.withColumn("_strike", atm_strike(spot, F.col("_interval")))
    df = with_black_scholes(df, "_call", spot, F.col("_strike"), F.col("_t"), F.col("_sigma"),
                            F.lit("CE"))
    df = with_black_scholes(df, "_put", spot, F.col("_strike"), F.col("_t"), F.col("_sigma"),
                            F.lit("PE"))
    premium = F.when(F.col("_kind") == "CE", F.col("_call")) \
               .when(F.col("_kind") == "PE", F.col("_put")).otherwise(F.col("_call") + F.col("_put"))
    opt = F.col("has_options")
    df = df.withColumn("_premium", F.when(opt, premium))
    return df.select(
        "as_of_date", "sc_code", F.col("_sym").alias("nse_symbol"),
        spot.alias("spot_price"), "has_options", "direction",
        F.when(opt, F.col("_kind")).alias("option_type"),
        F.when(opt, F.col("_strike")).alias("strike"),
        F.when(opt, F.col("_expiry")).alias("expiry"),
        F.col("_premium").alias("estimated_premium"),
        F.when(opt, F.col("_lot")).cast("int").alias("lot_size"),
        (F.col("_premium") * F.col("_lot")).alias("capital_required"),
        F.when(opt, F.col("_interval")).alias("strike_interval"))
