"""Derivatives, calendar, gap and option jobs over a folder of tables.

Each job takes (spark, tables_dir) and returns a lazy DataFrame. Range
parameters default to the span of the end-of-day data set (first half of 2024)
and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.operators import derivatives, gaps, options
from eodspark.plans.results import keep, store_folder
from eodspark.session import new_run_dir
from eodspark.sources import bars as bar_files
from eodspark.sources.contracts import reduce_contracts
from eodspark.sources.csv_files import write_named_csv
from eodspark.sources.exports import BASE_FIRST, load_watchlist_exports
from eodspark.sources.sinks import insert_if_absent
from eodspark.tables import BAR_KEY, Tables

SPAN_START = dt.date(2024, 1, 1)
SPAN_END = dt.date(2024, 6, 28)


def fo_daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and symbol: contracts, OI, OI change, put/call ratio, peak-OI strike, futures OI."""
    return derivatives.fo_summary(Tables(spark, tables_dir).fo_contracts)


def fo_summary_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed symbol's summary on its latest traded date."""
    t = Tables(spark, tables_dir)
    return derivatives.fo_summary_lookup(t.fo_contracts, t.contract_specs)


def trading_calendar_job(spark: SparkSession, tables_dir: str, start=SPAN_START,
                         end=SPAN_END) -> DataFrame:
    """Weekdays of the range that are not exchange holidays."""
    return gaps.trading_calendar(spark, Tables(spark, tables_dir).market_holidays, start, end)


def pending_load_dates_job(spark: SparkSession, tables_dir: str, start=SPAN_START,
                           end=SPAN_END, as_of=SPAN_END, recent_only: bool = False) -> DataFrame:
    """Weekdays of the range, not after as_of, with no bars loaded."""
    return gaps.pending_load_dates(spark, Tables(spark, tables_dir).equity_bars, start, end,
                                   as_of, recent_only)


def _missing(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gaps.missing_days(spark, t.equity_bars, t.watchlist_files, t.market_holidays,
                             start, end)


def missing_days_job(spark: SparkSession, tables_dir: str, start=SPAN_START,
                     end=SPAN_END) -> DataFrame:
    """Expected trading days with no bars, or with no exported watchlist."""
    return _missing(spark, tables_dir, start, end)


def gap_streaks_job(spark: SparkSession, tables_dir: str, start=SPAN_START,
                    end=SPAN_END) -> DataFrame:
    """Runs of at least three missing trading days."""
    return gaps.gap_streaks(_missing(spark, tables_dir, start, end))


def gap_summary_job(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END,
                    bar_refill_days: int = 30, store: str | None = None) -> DataFrame:
    """Per dataset: missing days, recent against older, due for refill. Due bar days are refilled
    in the store from landed old-format files."""
    t, missing = Tables(spark, tables_dir), _missing(spark, tables_dir, start, end)
    due = missing.where((F.col("dataset") == "bars") & (F.col("missing_date") >= F.date_sub(F.lit(end), bar_refill_days)))
    files = t.equity_files.join(due.select(F.col("missing_date").alias("_day")), bar_files.legacy_date() == F.col("_day"), "left_semi")
    refilled = bar_files.absent_rows(bar_files.legacy_format_lines(files), t.equity_bars)
    insert_if_absent(spark, f"{store_folder(spark, store)}/bars_added",
                     refilled.withColumn("loaded_at", F.current_timestamp()), BAR_KEY)
    return gaps.gap_summary(spark, missing, end, {"bars": bar_refill_days, "watchlists": 7})


def monthly_expiries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per as-of date: upcoming monthly expiries (last Thursdays)."""
    return options.monthly_expiries(Tables(spark, tables_dir).equity_bars)


def weekly_expiries_job(spark: SparkSession, tables_dir: str, num_expiries: int = 2) -> DataFrame:
    """Per as-of date: the next Thursdays."""
    return options.weekly_expiries(Tables(spark, tables_dir).equity_bars, num_expiries)


def contract_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code: derivative symbol, eligibility and specs."""
    t = Tables(spark, tables_dir)
    return options.contract_lookup(t.equity_bars, t.symbol_map, t.contract_specs)


def strike_ladder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per F&O underlying and date: strikes within five steps of the money."""
    t = Tables(spark, tables_dir)
    return options.strike_ladder(t.equity_bars, t.symbol_map, t.contract_specs).select(
        "trading_date", "sc_code", "spot", "strike_interval", "atm_strike", "strike", "is_atm",
        "call_moneyness", "put_moneyness")


def option_chain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per F&O underlying and date: model-priced chain for the nearest monthly expiry."""
    t = Tables(spark, tables_dir)
    return options.option_chain(t.equity_bars, t.symbol_map, t.contract_specs)


def black_scholes_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Black-Scholes price of every listed option contract."""
    t = Tables(spark, tables_dir)
    return options.black_scholes_prices(t.fo_contracts, t.equity_bars, t.symbol_map)


def heuristic_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intrinsic-plus-damped-time-value price of every listed option contract."""
    t = Tables(spark, tables_dir)
    return options.heuristic_prices(t.fo_contracts, t.equity_bars, t.symbol_map)


def directional_strikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported signal on an F&O code: ATM, OTM and OTM2 strikes."""
    t = Tables(spark, tables_dir)
    ex = load_watchlist_exports(t.watchlist_files)
    return options.directional_strikes(ex, t.symbol_map, t.contract_specs).select(
        "as_of_date", "sc_code", "strike_type", "option_type", "strike", "moneyness_pct")


def _setups(t: Tables) -> DataFrame:
    return options.trade_setups(load_watchlist_exports(t.watchlist_files), t.symbol_map, t.contract_specs)


SETUP = ["setup_date", "sc_code", "recommended_strike", "recommended_option_type"]


def trade_setups_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store weekly ATM and OTM setups per exported signal on an F&O code, and write their trading sheets."""
    store = store_folder(spark, store)
    setups = keep(spark, store, "trading_setups", _setups(Tables(spark, tables_dir)), SETUP,
                  ["confidence_score", "estimated_premium"])
    write_trading_sheets(options.trading_sheets(setups), f"{store}/exports")
    return setups


def write_trading_sheets(sheets: DataFrame, folder: str) -> None:
    """One ``options_trading_sheet_yyyyMMdd.csv`` for each setup date; a file of that name is replaced."""
    name = F.date_format("setup_date", "'options_trading_sheet_'yyyyMMdd'.csv'")
    write_named_csv(sheets.select(name.alias("file_name"), "position",
                                  *[F.col(c).alias(n) for c, n in options.TRADING_SHEET.items()]), folder)


def trading_sheet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one CSV trading sheet for each setup date and return the lines of all sheets."""
    sheets = options.trading_sheets(_setups(Tables(spark, tables_dir)))
    write_trading_sheets(sheets, new_run_dir(spark, "trading-sheets"))
    return sheets


def option_setup_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the option of each trade setup traded at in the next session."""
    t = Tables(spark, tables_dir)
    return options.setup_outcomes(_setups(t), t.fo_contracts)


def max_pain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, symbol and expiry: the strike at which option holders would be paid least."""
    return derivatives.max_pain(reduce_contracts(Tables(spark, tables_dir).fo_contracts))


def implied_volatility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The volatility that explains the price of each traded option contract."""
    t = Tables(spark, tables_dir)
    return options.implied_volatilities(reduce_contracts(t.fo_contracts), t.equity_bars, t.symbol_map)


def volatility_curves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market's volatility over strikes, and how well it prices the next session."""
    t = Tables(spark, tables_dir)
    return options.volatility_curves(reduce_contracts(t.fo_contracts, ["close_price"]), t.equity_bars, t.symbol_map)


def symbol_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derivatives symbols that the codes missing from the symbol map may belong to."""
    t = Tables(spark, tables_dir)
    return options.symbol_suggestions(t.equity_bars, t.symbol_map, t.contract_specs)


def option_recommendations_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """One ATM call, put or straddle per exported row (base export preferred), with a CSV file for each date."""
    t = Tables(spark, tables_dir)
    ex = load_watchlist_exports(t.watchlist_files, BASE_FIRST)
    found = options.option_recommendations(ex, t.symbol_map, t.contract_specs)
    write_recommendations(found, f"{store_folder(spark, store)}/exports")
    return found


def write_recommendations(found: DataFrame, folder: str) -> None:
    """One ``option_recommendations_yyyyMMdd.csv`` for each date; a file of that name is replaced."""
    name = F.date_format("as_of_date", "'option_recommendations_'yyyyMMdd'.csv'")
    write_named_csv(found.select(name.alias("file_name"), F.col("sc_code").alias("position"), "*"), folder)


def watchlist_exports_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the preferred export file per run date."""
    from eodspark.sources.exports import EXPORT_COLUMNS
    return load_watchlist_exports(Tables(spark, tables_dir).watchlist_files).select(*EXPORT_COLUMNS)


def newest_trading_date(bars: DataFrame):
    """The newest trading date as a scalar-subquery column (evaluated by Spark, not the driver)."""
    return bars.agg(F.max("trading_date")).scalar()
