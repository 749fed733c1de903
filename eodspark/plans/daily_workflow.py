"""The scheduled daily run: load, context, watchlist, options, tracking, positions, gaps.

The run works on a *store*: a folder of Parquet tables that the daily jobs own
(bars, contracts, derivatives summary, predictions, results, accuracy
summaries, setups, the position ledger and its performance log) plus an
``exports`` folder of CSV files for people. Landed files and lookups come in
as DataFrames. Each stage is a Spark job over whole tables; only a handful of
counts and the run's as-of date reach the driver.

Every write is keyed (insert-if-absent or upsert, see ``eodspark.sources.sinks``)
or replaces a dated export, so running the workflow twice on the same day
leaves the store as one run leaves it. As in the scheduled job it replaces,
a failure while loading or building the watchlist stops the run; the later
stages record their failure in the run log and the run goes on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.operators import gaps, market, metrics, movers, options, positions, tracking
from eodspark.operators.options import fno_codes
from eodspark.operators.watchlist import bars_for_date, daily_summary
from eodspark.plans.derivatives_jobs import write_recommendations, write_trading_sheets
from eodspark.plans.load_jobs import run_equity_load, run_fo_load
from eodspark.plans.tracking_jobs import paper_trading_step, store_report, tracking_report
from eodspark.plans.watchlist_jobs import daily_watchlist, write_watchlist_files
from eodspark.sources import bars as bar_files
from eodspark.sources.exports import NUMBER_COLUMNS, TEXT_COLUMNS, load_watchlist_exports
from eodspark.sources.landed import date_in_name
from eodspark.sources.sinks import read_stored, replace_table, upsert

RUN_LOG_SCHEMA = "stage string, status string, rows bigint, detail string"


@dataclass
class DailyInputs:
    """What one daily run reads besides its store."""
    equity_files: DataFrame
    fo_files: DataFrame
    watchlist_files: DataFrame
    liquid_codes: DataFrame
    symbol_map: DataFrame
    contract_specs: DataFrame
    market_holidays: DataFrame


@dataclass
class StorePaths:
    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root.rstrip('/')}/{name}"


def export_layout(watchlist: DataFrame) -> DataFrame:
    """A daily watchlist in the layout of parsed export files (absent columns NULL)."""
    have = set(watchlist.columns)
    cols = [F.col("as_of_date"), F.col("sc_code")]
    for c in TEXT_COLUMNS:
        cols.append((F.col(c) if c in have else F.lit(None)).cast("string").alias(c))
    for c in NUMBER_COLUMNS:
        cols.append((F.col(c) if c in have else F.lit(None)).cast("double").alias(c))
    return watchlist.select(*cols, F.lit("base").alias("source"))


def run_daily_workflow(spark: SparkSession, store_root: str, inputs: DailyInputs,
                       gap_days: int = 7, bar_refill_days: int = 2) -> DataFrame:
    """Run every stage once for the newest trading date; returns the run log."""
    store = StorePaths(store_root)
    log: list[tuple] = []

    def record(stage: str, rows: int, detail: str = "") -> None:
        log.append((stage, "OK", int(rows), detail))

    # Load: landed equity and derivatives files (failures stop the run).
    added = run_equity_load(spark, inputs.equity_files, store.equity_bars,
                            f"{store.rejects}/equity")
    record("equity_load", added, "bars appended for absent keys")
    merged = run_fo_load(spark, inputs.fo_files, store.fo_contracts, store.fo_summary,
                         f"{store.rejects}/fo")
    record("fo_load", merged, "contract rows in the merged dates")

    bars = spark.read.parquet(store.equity_bars)
    as_of = bars.agg(F.max("trading_date")).head()[0]
    day = as_of.strftime("%Y%m%d")
    as_of_col = F.lit(as_of)

    # Context and watchlist (failures stop the run). Both read only the as-of date's
    # lookback window of bars.
    recent = bars_for_date(bars, as_of)
    context = market.market_context(recent).where(F.col("trading_date") == as_of_col)
    upsert(spark, store.market_context, context, ["trading_date"])
    record("market_context", context.count())
    wl = daily_watchlist(bars, inputs.liquid_codes, inputs.symbol_map, as_of).persist()
    try:
        write_watchlist_files(wl, store.exports)
        summary = daily_summary(wl, fno_codes(inputs.symbol_map, inputs.contract_specs, "chain"))
        upsert(spark, store.watchlist_summary, summary, ["as_of_date"])
        depth = metrics.history_depth(metrics.intraday_metrics(recent)) \
            .where(F.col("as_of_date") == as_of_col)
        upsert(spark, store.history_depth, depth, ["as_of_date", "days_analyzed"])
        record("watchlist", wl.count(), f"exports/options_watchlist_{day}.csv")

        today = export_layout(wl)
        earlier = load_watchlist_exports(inputs.watchlist_files) \
            .where(F.col("as_of_date") != as_of_col)
        exports = earlier.unionByName(today.select(*earlier.columns))

        def stage(name: str, fn) -> None:
            try:
                rows, detail = fn()
                record(name, rows, detail)
            except Exception as exc:
                log.append((name, "FAILED", 0, str(exc)))

        def options_stage():
            recs = options.option_recommendations(today, inputs.symbol_map, inputs.contract_specs)
            write_recommendations(recs, store.exports)
            setups = options.trade_setups(today, inputs.symbol_map, inputs.contract_specs)
            upsert(spark, store.trading_setups, setups,
                   ["setup_date", "sc_code", "recommended_strike", "recommended_option_type"],
                   ["confidence_score", "estimated_premium"], ["setup_date"])
            write_trading_sheets(options.trading_sheets(setups), store.exports)
            return setups.count(), "recommendations, setups and trading sheet"

        def tracking_stage():
            preds = upsert(spark, store.watchlist_predictions,
                           tracking.prediction_levels(exports), ["prediction_date", "sc_code"],
                           PREDICTION_UPDATES, ["prediction_date"])
            due = tracking.prediction_outcomes(preds, bars) \
                .where(F.col("evaluation_date") <= as_of_col).select(*tracking.OUTCOME_COLUMNS)
            upsert(spark, store.prediction_results, due,
                   ["prediction_date", "sc_code", "days_after"], partition_by=["prediction_date"])
            report = tracking_report(
                tracking.summary_rows(preds, tracking.prediction_outcomes(preds, bars), bars)
                .where(F.col("summary_date") == as_of_col))
            store_report(spark, store.accuracy_summary, report)
            # A mover's volume surge compares with the previous calendar day only.
            two_days = bars.where(F.col("trading_date").between(F.date_sub(as_of_col, 1),
                                                                as_of_col))
            flagged = movers.movers_predicted(
                movers.big_movers(two_days).where(F.col("trading_date") == as_of_col), preds)
            upsert(spark, store.big_movers, flagged, ["trading_date", "sc_code"],
                   partition_by=["trading_date"])
            upsert(spark, store.mover_coverage, movers.mover_coverage(flagged),
                   ["analysis_date"])
            return report.count(), "predictions, results, summary, movers"

        def positions_stage():
            ledger = read_stored(spark, store.paper_positions)
            stepped = paper_trading_step(ledger, bars, exports)
            new_ledger = replace_table(spark, store.paper_positions, stepped)
            perf = positions.ledger_performance(new_ledger, as_of_col)
            upsert(spark, store.ledger_performance, perf, ["date"])
            return new_ledger.count(), "ledger rows after exits and entries"

        def gap_stage():
            start = as_of - dt.timedelta(days=gap_days)
            in_range = bars.where(F.col("trading_date").between(F.lit(start), as_of_col))
            missing = gaps.missing_days(spark, in_range, inputs.watchlist_files,
                                        inputs.market_holidays, start, as_of)
            due = missing.where((F.col("dataset") == "bars") & (F.col("missing_date")
                                >= F.date_sub(as_of_col, bar_refill_days)))
            legacy = bar_files.legacy_format_files(inputs.equity_files).withColumn(
                "_day", date_in_name(F.col("path"), r"(\d{8})", "ddMMyyyy"))
            refill = legacy.join(due.select(F.col("missing_date").alias("_day")), "_day",
                                 "left_semi").drop("_day")
            n = run_equity_load(spark, refill, store.equity_bars, f"{store.rejects}/equity",
                                legacy=True)
            return n, f"{missing.count()} missing days since {start}; bars refilled"

        stage("options", options_stage)
        stage("tracking", tracking_stage)
        stage("positions", positions_stage)
        stage("gaps", gap_stage)
    finally:
        wl.unpersist()
    return spark.createDataFrame(log, RUN_LOG_SCHEMA)


PREDICTION_UPDATES = ["predicted_direction", "entry_price", "target_price", "stop_loss",
                      "combined_score", "options_score"]
