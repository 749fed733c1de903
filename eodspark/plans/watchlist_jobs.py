"""Watchlist jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.operators import metrics as m
from eodspark.operators import signal_studies
from eodspark.operators.adjustments import adjusted_bars
from eodspark.operators.scoring import LIMITED_SCREEN, STRICT_SCREEN, options_score
from eodspark.operators.options import fno_codes, mapped_symbols
from eodspark.operators.watchlist import (bars_for_date, daily_summary, ranked_watchlist,
                                          signal_breakdown, signal_decisions, watchlist_backtest)
from eodspark.plans.results import keep, store_folder
from eodspark.session import new_run_dir, shared_dir
from eodspark.sources.csv_files import read_named_csv, write_named_csv
from eodspark.tables import Tables


def intraday_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per as-of date and code: latest bar against earlier bars of a 15-day window."""
    return m.intraday_metrics(Tables(spark, tables_dir).equity_bars)


def options_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per as-of date and code: score, data quality, direction, strategy, risk, ATM strike."""
    t = Tables(spark, tables_dir)
    scored = options_score(m.intraday_metrics_full(t.equity_bars), t.liquid_codes)
    return scored.select("as_of_date", "sc_code", "options_score", "data_quality", "direction",
                         "strategy_type", "risk_level", "atm_strike")


HISTORY_COLUMNS = ["as_of_date", "rank", "sc_code", "sc_name", "close_price", "options_score",
                   "direction", "strategy_type", "data_quality", "market_confidence"]
PRESET_COLUMNS = ["as_of_date", "rank", "sc_code", "options_score", "direction",
                  "market_confidence"]


def watchlist_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated, screened top 30 per trading date."""
    t = Tables(spark, tables_dir)
    return ranked_watchlist(t.equity_bars, t.liquid_codes).select(*HISTORY_COLUMNS)


def watchlist_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 30 per date under the strict preset (at least five bars)."""
    t = Tables(spark, tables_dir)
    return ranked_watchlist(t.equity_bars, t.liquid_codes, STRICT_SCREEN).select(*PRESET_COLUMNS)


def watchlist_limited_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 30 per date under the limited-data preset (score of at least 30)."""
    t = Tables(spark, tables_dir)
    return ranked_watchlist(t.equity_bars, t.liquid_codes, LIMITED_SCREEN).select(*PRESET_COLUMNS)


def history_depth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes per number of bars analysed, per as-of date."""
    return m.history_depth(m.intraday_metrics(Tables(spark, tables_dir).equity_bars))


def stale_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose newest window bar is older than the as-of date."""
    return m.stale_codes(m.intraday_metrics(Tables(spark, tables_dir).equity_bars))


def watchlist_daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: watchlist size, direction counts, mean score, LOW quality, F&O counts."""
    t = Tables(spark, tables_dir)
    wl = ranked_watchlist(t.equity_bars, t.liquid_codes)
    return daily_summary(wl, fno_codes(t.symbol_map, t.contract_specs, "chain")).select(
        "as_of_date", "total", "bullish", "bearish", "neutral", "avg_score", "low_quality",
        "with_options", "without_options")


DAILY_COLUMNS = ["rank", "sc_code", "sc_name", "nse_symbol", "close_price", "price_change_pct",
                 "momentum_3d", "volume_ratio", "turnover_cr", "atr_pct", "options_score",
                 "direction", "strategy_type", "strike_suggestion", "days_analyzed",
                 "data_quality", "market_confidence"]
#: Fields of a watchlist file.
FILE_FIELDS = [*DAILY_COLUMNS[1:], "market_filter_reason"]


def with_export_columns(watchlist: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """A ranked watchlist with the derivatives symbol and the market reasons as text."""
    return (watchlist.join(mapped_symbols(symbol_map, "chain"), "sc_code", "left")
            .withColumn("market_filter_reason", F.array_join("market_reasons", " | "))
            .select("as_of_date", "rank", *FILE_FIELDS))


def write_watchlist_files(watchlist: DataFrame, folder: str) -> None:
    """One ``options_watchlist_yyyyMMdd.csv`` for each as-of date; a file of that name is replaced."""
    name = F.date_format("as_of_date", "'options_watchlist_'yyyyMMdd'.csv'")
    write_named_csv(watchlist.select(name.alias("file_name"), F.col("rank").alias("position"), *FILE_FIELDS), folder)


def daily_watchlist(bars: DataFrame, liquid_codes: DataFrame, symbol_map: DataFrame,
                    as_of=None, fresh_only: bool = False) -> DataFrame:
    """The watchlist of one as-of date (default: the newest trading date), export columns.

    Only the bars of the as-of date's lookback window are read.
    """
    if as_of is None:
        as_of = bars.agg(F.max("trading_date")).head()[0]
    day = F.lit(str(as_of)).cast("date")
    wl = ranked_watchlist(bars_for_date(bars, as_of), liquid_codes, fresh_only=fresh_only) \
        .where(F.col("as_of_date") == day)
    return with_export_columns(wl, symbol_map)


def options_watchlist_daily_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The newest trading date's gated top-30 watchlist in export layout.

    Its dated file is written, and its counts and those of the bars analysed are stored.
    """
    t, store = Tables(spark, tables_dir), store_folder(spark, store)
    as_of = t.equity_bars.agg(F.max("trading_date")).head()[0]
    shared_dir(spark)
    watchlist = daily_watchlist(t.equity_bars, t.liquid_codes, t.symbol_map, as_of).checkpoint()
    write_watchlist_files(watchlist, f"{store}/exports")
    keep(spark, store, "watchlist_summary",
         daily_summary(watchlist, fno_codes(t.symbol_map, t.contract_specs, "chain")), ["as_of_date"])
    depth = m.history_depth(m.intraday_metrics(bars_for_date(t.equity_bars, as_of))).where(F.col("as_of_date") == F.lit(as_of))
    keep(spark, store, "history_depth", depth, ["as_of_date", "days_analyzed"])
    return watchlist.select(*DAILY_COLUMNS)


def watchlist_export_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the watchlist file of every as-of date and return the records read back from them."""
    t = Tables(spark, tables_dir)
    watchlist = with_export_columns(ranked_watchlist(t.equity_bars, t.liquid_codes), t.symbol_map)
    folder = new_run_dir(spark, "watchlists")
    write_watchlist_files(watchlist, folder)
    return read_named_csv(spark, folder, watchlist.select(*FILE_FIELDS).schema)


def signal_decisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and screened code: why its strategy, and whether and why the market gate takes it."""
    t = Tables(spark, tables_dir)
    return signal_decisions(t.equity_bars, t.liquid_codes).select(
        "as_of_date", "sc_code", "close_price", "options_score", "direction", "strategy_reason",
        "should_trade", "market_confidence", "market_reasons")


def watchlist_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How listed, crowded-out and skipped signals of the whole history fared."""
    t = Tables(spark, tables_dir)
    return watchlist_backtest(signal_decisions(t.equity_bars, t.liquid_codes), t.equity_bars)


def signal_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where signals earn: next-bar accuracy by regime, direction, data quality and series group, with all subtotals."""
    t = Tables(spark, tables_dir)
    return signal_breakdown(t.equity_bars, t.liquid_codes)


def adjusted_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars with prices and volumes adjusted for splits and bonus issues."""
    t = Tables(spark, tables_dir)
    return adjusted_bars(t.equity_bars, t.market_holidays)


def exit_rule_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How all taken signals would have ended under five hundred settings of stop, target and holding time."""
    t = Tables(spark, tables_dir)
    return signal_studies.exit_rule_sweep(signal_decisions(t.equity_bars, t.liquid_codes), t.equity_bars)


def premarket_gap_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how far each listed code has opened against its signal, past the stop."""
    t = Tables(spark, tables_dir)
    return signal_studies.premarket_gap_risk(ranked_watchlist(t.equity_bars, t.liquid_codes), t.equity_bars)


def futures_confirmation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the day's futures back each signal, and what the next bar brought."""
    t = Tables(spark, tables_dir)
    return signal_studies.futures_confirmation(signal_decisions(t.equity_bars, t.liquid_codes), t.equity_bars,
                                               t.symbol_map, t.fo_contracts)
