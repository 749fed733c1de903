-- Per trading date with breadth values in its trailing ten calendar days: market regime and its support.
WITH daily AS (
  SELECT trading_date,
         count(*) FILTER (WHERE close_price > prev_close) / count(*) AS adv_ratio,
         avg((CAST(close_price AS DOUBLE) - CAST(prev_close AS DOUBLE)) / CAST(prev_close AS DOUBLE) * 100) AS avg_chg
  FROM equity_bars WHERE prev_close > 0 AND no_of_shrs > 0
  GROUP BY trading_date
), dates AS (SELECT DISTINCT trading_date FROM equity_bars),
w AS (
  SELECT d.trading_date,
         count(v.trading_date) AS days_analyzed,
         avg(v.adv_ratio) AS avg_advance_ratio,
         avg(v.avg_chg) AS avg_change_pct,
         count(*) FILTER (WHERE v.adv_ratio > 0.5) AS bull_days,
         count(*) FILTER (WHERE v.adv_ratio < 0.5) AS bear_days
  FROM dates d LEFT JOIN daily v
    ON v.trading_date BETWEEN d.trading_date - INTERVAL 10 DAY AND d.trading_date
  GROUP BY d.trading_date
)
SELECT trading_date, CAST(days_analyzed AS INTEGER) AS days_analyzed, avg_advance_ratio, avg_change_pct,
       CASE WHEN avg_advance_ratio >= 0.60 AND avg_change_pct > 0.5 THEN 'STRONG_BULLISH'
            WHEN avg_advance_ratio >= 0.55 THEN 'BULLISH'
            WHEN avg_advance_ratio >= 0.45 THEN 'NEUTRAL'
            WHEN avg_advance_ratio >= 0.40 THEN 'BEARISH'
            ELSE 'STRONG_BEARISH' END AS regime,
       CASE WHEN avg_advance_ratio >= 0.60 AND avg_change_pct > 0.5 THEN 5
            WHEN avg_advance_ratio >= 0.55 THEN 4
            WHEN avg_advance_ratio >= 0.45 THEN 3
            WHEN avg_advance_ratio >= 0.40 THEN 2
            ELSE 1 END AS regime_score,
       CAST(bull_days AS INTEGER) AS bull_days, CAST(bear_days AS INTEGER) AS bear_days,
       greatest(bull_days, bear_days) / days_analyzed AS consistency
FROM w WHERE days_analyzed > 0
