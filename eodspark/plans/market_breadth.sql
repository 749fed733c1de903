-- Per trading date: advance/decline counts and ratios, up-volume ratio, mean and exact median change.
WITH r AS (
  SELECT trading_date, close_price, prev_close, no_of_shrs,
         (CAST(close_price AS DOUBLE) - CAST(prev_close AS DOUBLE)) / CAST(prev_close AS DOUBLE) * 100 AS chg
  FROM equity_bars
  WHERE prev_close > 0 AND no_of_shrs > 0 AND close_price > 0
), d AS (
  SELECT trading_date,
         count(*) AS total_stocks,
         count(*) FILTER (WHERE close_price > prev_close) AS advances,
         count(*) FILTER (WHERE close_price < prev_close) AS declines,
         count(*) FILTER (WHERE close_price = prev_close) AS unchanged,
         coalesce(sum(no_of_shrs) FILTER (WHERE close_price > prev_close), 0) AS up_vol,
         coalesce(sum(no_of_shrs) FILTER (WHERE close_price < prev_close), 0) AS down_vol,
         avg(chg) AS avg_change_pct,
         quantile_cont(chg, 0.5) AS median_change_pct
  FROM r GROUP BY trading_date
)
SELECT trading_date, total_stocks, advances, declines, unchanged,
       advances / total_stocks AS advance_ratio,
       declines / total_stocks AS decline_ratio,
       CASE WHEN up_vol + down_vol = 0 THEN 0.5
            ELSE CAST(up_vol AS DOUBLE) / CAST(up_vol + down_vol AS DOUBLE) END AS up_volume_ratio,
       avg_change_pct, median_change_pct
FROM d
