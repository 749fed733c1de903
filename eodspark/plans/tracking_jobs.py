"""Prediction-tracking, mover and ledger jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.operators import movers, positions, tracking
from eodspark.plans.derivatives_jobs import newest_trading_date
from eodspark.plans.results import keep, store_folder
from eodspark.session import new_run_dir
from eodspark.sources.exports import load_watchlist_exports
from eodspark.sources.sinks import insert_if_absent, upsert
from eodspark.tables import Tables


def _predictions(t: Tables) -> DataFrame:
    return tracking.prediction_levels(load_watchlist_exports(t.watchlist_files))


def normalize_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported row: the direction and score the trackers use."""
    ex = tracking.normalize_signals(load_watchlist_exports(Tables(spark, tables_dir).watchlist_files))
    return ex.select("as_of_date", "sc_code", F.col("norm_direction").alias("direction"),
                     F.col("norm_score").alias("score"))


PREDICTION, RESULT = ["prediction_date", "sc_code"], ["prediction_date", "sc_code", "days_after"]


def prediction_levels_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store dated predictions with entry, target and stop."""
    return keep(spark, store, "watchlist_predictions", _predictions(Tables(spark, tables_dir)), PREDICTION)


def prediction_outcomes_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store the outcome of every prediction 1, 3 and 5 calendar days later."""
    t = Tables(spark, tables_dir)
    found = tracking.prediction_outcomes(_predictions(t), t.equity_bars).select(*tracking.OUTCOME_COLUMNS)
    return keep(spark, store, "prediction_results", found, RESULT)


def prediction_outcomes_trading_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every prediction 1, 3 and 5 bars later."""
    t = Tables(spark, tables_dir)
    return tracking.prediction_outcomes_trading_days(_predictions(t), t.equity_bars)


def _summary_rows(t: Tables) -> DataFrame:
    preds = _predictions(t)
    outs = tracking.prediction_outcomes(preds, t.equity_bars)
    return tracking.summary_rows(preds, outs, t.equity_bars)


def outcomes_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last 30 days of predictions with their 1, 3 and 5 day results."""
    t = Tables(spark, tables_dir)
    preds = _predictions(t)
    outs = tracking.prediction_outcomes(preds, t.equity_bars)
    return tracking.outcomes_wide(preds, outs, newest_trading_date(t.equity_bars))


SUMMARY_COLUMNS = ["summary_date", "period_days", "total_predictions", "total_evaluated",
                   "direction_correct_1d", "direction_correct_3d", "direction_correct_5d",
                   "direction_accuracy_1d", "direction_accuracy_3d", "direction_accuracy_5d",
                   "targets_hit_pct", "stops_hit_pct"]


def accuracy_summary_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store per summary date the 30-day prediction counts and accuracy per horizon."""
    found = tracking.accuracy_summary(_summary_rows(Tables(spark, tables_dir))).select(*SUMMARY_COLUMNS)
    return keep(spark, store, "accuracy_by_date", found, ["summary_date"])


def accuracy_by_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per summary date: one-day accuracy by score bucket."""
    return tracking.accuracy_by_score(_summary_rows(Tables(spark, tables_dir)))


def best_strategy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per summary date: the strategy with the best one-day accuracy."""
    return tracking.best_strategy(_summary_rows(Tables(spark, tables_dir)))


def accuracy_ztest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per summary date and horizon: z test of accuracy against a coin flip."""
    return tracking.accuracy_ztest(tracking.accuracy_summary(_summary_rows(Tables(spark, tables_dir))))


def accuracy_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per strategy and horizon: accuracy with an interval that allows for calls of one day moving together."""
    t = Tables(spark, tables_dir)
    predictions = _predictions(t)
    return tracking.accuracy_intervals(predictions, tracking.prediction_outcomes(predictions, t.equity_bars))


def recent_calls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest 20 one-day results of the last week, their hit rate and the best five."""
    t = Tables(spark, tables_dir)
    preds = _predictions(t)
    outs = tracking.prediction_outcomes(preds, t.equity_bars)
    return tracking.recent_calls(preds, outs, newest_trading_date(t.equity_bars))


REPORT_COLUMNS = [*SUMMARY_COLUMNS, "high_score_accuracy", "medium_score_accuracy",
                  "low_score_accuracy", "best_strategy", "best_strategy_accuracy"]
COUNTS = ["period_days", "direction_correct_1d", "direction_correct_3d", "direction_correct_5d"]


def tracking_report(rows: DataFrame) -> DataFrame:
    """Accuracy, score buckets and best strategy of each summary date in ``tracking.summary_rows``."""
    return (tracking.accuracy_summary(rows).join(tracking.accuracy_by_score(rows), "summary_date")
            .join(tracking.best_strategy(rows), "summary_date").select(*REPORT_COLUMNS))


def store_report(spark: SparkSession, path: str, report: DataFrame) -> DataFrame:
    """Keep one row for each summary date at ``path``, with percentages of two decimals; returns the store."""
    stored = [F.round(c, 2).cast("decimal(5,2)").alias(c) if c.endswith(("_pct", "_accuracy"))
              or c.startswith("direction_accuracy") else F.col(c) for c in REPORT_COLUMNS]
    return upsert(spark, path, report.select(*stored), ["summary_date"])


def latest_summary(store: DataFrame) -> DataFrame:
    """The newest row of the stored reports; none when nothing is stored."""
    return store.orderBy(F.desc("summary_date")).limit(1)


def latest_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the report of every summary date and return the newest one."""
    report = tracking_report(_summary_rows(Tables(spark, tables_dir)))
    return latest_summary(store_report(spark, new_run_dir(spark, "accuracy-summary"), report))


def prediction_tracking_daily_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Track the predictions of the newest trading date and report on the last thirty days.

    Predictions and the results due by that date are stored, then the report is drawn from what is
    stored. Only the exports and bars of the report's period are used. A rerun changes nothing.
    """
    t, store = Tables(spark, tables_dir), store_folder(spark, store)
    as_of = F.lit(t.equity_bars.agg(F.max("trading_date")).head()[0])
    since = F.date_sub(as_of, tracking.SUMMARY_DAYS)
    exports = load_watchlist_exports(t.watchlist_files).where(F.col("as_of_date").between(since, as_of))
    stored = keep(spark, store, "watchlist_predictions", tracking.prediction_levels(exports), PREDICTION)
    predictions = stored.where(F.col("prediction_date").between(since, as_of))
    bars = t.equity_bars.where(F.col("trading_date").between(since, as_of))
    due = tracking.prediction_outcomes(predictions, bars).select(*tracking.OUTCOME_COLUMNS)
    results = keep(spark, store, "prediction_results", due, RESULT)
    rows = tracking.summary_rows(predictions, results, bars.where(F.col("trading_date") == as_of))
    report = tracking_report(rows).checkpoint()
    store_report(spark, f"{store}/accuracy_summary", report)
    return report.drop(*COUNTS)


def big_movers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: codes that moved more than 3% on volume."""
    return movers.big_movers(Tables(spark, tables_dir).equity_bars)


def _flagged_movers(t: Tables) -> DataFrame:
    return movers.movers_predicted(movers.big_movers(t.equity_bars), _predictions(t))


def movers_predicted_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store for each big mover whether it was predicted the day before."""
    return keep(spark, store, "big_movers", _flagged_movers(Tables(spark, tables_dir)), ["trading_date", "sc_code"])


def mover_coverage_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store for each date with movers how many were predicted and the return missed."""
    return keep(spark, store, "mover_coverage", movers.mover_coverage(_flagged_movers(Tables(spark, tables_dir))),
                ["analysis_date"])


def mark_to_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open positions valued at their latest bar."""
    t = Tables(spark, tables_dir)
    return positions.mark_to_market(t.paper_positions, t.equity_bars,
                                    newest_trading_date(t.equity_bars))


def position_exits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with exit rules applied."""
    t = Tables(spark, tables_dir)
    return positions.position_exits(t.paper_positions, t.equity_bars,
                                    newest_trading_date(t.equity_bars)) \
                    .select(*positions.LEDGER_COLUMNS)


def exit_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger position: the first exit that the rules called for, against the recorded one."""
    t = Tables(spark, tables_dir)
    return positions.exit_audit(t.paper_positions, t.equity_bars)


def position_entries_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Append new positions from the newest export to the store's ledger, and return them.

    The ledger starts with the given positions. A code that is open in it isn't entered again, so a
    rerun finds nothing to add.
    """
    t, path = Tables(spark, tables_dir), f"{store_folder(spark, store)}/paper_positions"
    ledger = insert_if_absent(spark, path, t.paper_positions, ["trade_id"])
    entries = positions.next_trade_ids(ledger, positions.position_entries(
        load_watchlist_exports(t.watchlist_files), ledger)).checkpoint()
    insert_if_absent(spark, path, entries.select(*(
        (F.col(f.name) if f.name in entries.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in ledger.schema)), ["trade_id"])
    return entries.select("entry_date", "sc_code", "direction", "entry_price", "quantity", "position_value",
                          "confidence_score", "status")


def ledger_performance_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store one performance row for the ledger."""
    t = Tables(spark, tables_dir)
    return keep(spark, store, "ledger_performance",
                positions.ledger_performance(t.paper_positions, newest_trading_date(t.equity_bars)), ["date"])


def ledger_period_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of positions entered in the last 30 days."""
    t = Tables(spark, tables_dir)
    return positions.ledger_period_stats(t.paper_positions, newest_trading_date(t.equity_bars))


def paper_trading_step(ledger: DataFrame, bars: DataFrame, exports: DataFrame) -> DataFrame:
    """One ledger step: exits at the newest bar date, then entries from the newest export.

    Codes still open after the exits are not entered again. Returns the new
    ledger (updated rows plus appended entries with fresh trade ids).
    """
    as_of = newest_trading_date(bars)
    after_exits = positions.position_exits(ledger, bars, as_of)
    entries = positions.position_entries(exports, after_exits)
    numbered = positions.next_trade_ids(after_exits, entries)
    new_rows = numbered.select(
        "trade_id", "sc_code", "direction", "entry_date",
        F.col("entry_price").cast("decimal(15,2)").alias("entry_price"), "quantity",
        F.lit(None).cast("date").alias("exit_date"),
        F.lit(None).cast("decimal(15,2)").alias("exit_price"),
        F.lit(None).cast("string").alias("exit_reason"),
        F.lit(None).cast("decimal(15,2)").alias("pnl_amount"),
        F.lit(None).cast("decimal(10,2)").alias("pnl_percent"),
        F.lit(None).cast("int").alias("holding_days"), "status")
    return after_exits.select(*positions.LEDGER_COLUMNS).unionByName(new_rows)


def paper_trading_step_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after one daily step of exits and entries."""
    t = Tables(spark, tables_dir)
    return paper_trading_step(t.paper_positions, t.equity_bars,
                              load_watchlist_exports(t.watchlist_files))
