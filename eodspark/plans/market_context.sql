-- One row per trading date: breadth ratios, trailing regime (UNKNOWN and 3 when absent) and the best and worst series groups.
WITH dates AS (SELECT DISTINCT trading_date FROM equity_bars),
r AS (
  SELECT trading_date, close_price, prev_close, no_of_shrs,
         (CAST(close_price AS DOUBLE) - CAST(prev_close AS DOUBLE)) / CAST(prev_close AS DOUBLE) * 100 AS chg
  FROM equity_bars WHERE prev_close > 0 AND no_of_shrs > 0 AND close_price > 0
), breadth AS (
  SELECT trading_date,
         count(*) FILTER (WHERE close_price > prev_close) / count(*) AS advance_ratio,
         count(*) FILTER (WHERE close_price < prev_close) / count(*) AS decline_ratio,
         CASE WHEN coalesce(sum(no_of_shrs) FILTER (WHERE close_price <> prev_close), 0) = 0 THEN 0.5
              ELSE coalesce(sum(no_of_shrs) FILTER (WHERE close_price > prev_close), 0)
                   / sum(no_of_shrs) FILTER (WHERE close_price <> prev_close) END AS up_volume_ratio,
         avg(chg) AS avg_change_pct
  FROM r GROUP BY trading_date
), daily AS (
  SELECT trading_date, count(*) FILTER (WHERE close_price > prev_close) / count(*) AS adv_ratio,
         avg((CAST(close_price AS DOUBLE) - CAST(prev_close AS DOUBLE)) / CAST(prev_close AS DOUBLE) * 100) AS avg_chg
  FROM equity_bars WHERE prev_close > 0 AND no_of_shrs > 0 GROUP BY trading_date
), regime AS (
  SELECT d.trading_date, avg(v.adv_ratio) AS a, avg(v.avg_chg) AS c, count(v.trading_date) AS n
  FROM dates d JOIN daily v ON v.trading_date BETWEEN d.trading_date - INTERVAL 10 DAY AND d.trading_date
  GROUP BY d.trading_date
), perf AS (
  SELECT d.trading_date, e.sc_group,
         avg((CAST(e.close_price AS DOUBLE) - CAST(e.prev_close AS DOUBLE)) / CAST(e.prev_close AS DOUBLE) * 100) AS avg_return
  FROM dates d JOIN equity_bars e ON e.trading_date BETWEEN d.trading_date - INTERVAL 5 DAY AND d.trading_date
  WHERE e.prev_close > 0 AND e.no_of_shrs > 0 AND e.sc_group IS NOT NULL AND e.sc_group <> ''
  GROUP BY d.trading_date, e.sc_group HAVING count(DISTINCT e.sc_code) >= 5
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trading_date ORDER BY avg_return DESC NULLS LAST, sc_group ASC) AS rd,
            row_number() OVER (PARTITION BY trading_date ORDER BY avg_return ASC NULLS FIRST, sc_group DESC) AS ra
  FROM perf
), tops AS (
  SELECT trading_date, list(sc_group ORDER BY rd) FILTER (WHERE rd <= 5) AS top_sectors,
         list(sc_group ORDER BY ra) FILTER (WHERE ra <= 5) AS bottom_sectors
  FROM ranked GROUP BY trading_date
)
SELECT d.trading_date, b.advance_ratio, b.decline_ratio, b.up_volume_ratio, b.avg_change_pct,
       CASE WHEN g.n IS NULL THEN 'UNKNOWN' WHEN g.a >= 0.60 AND g.c > 0.5 THEN 'STRONG_BULLISH' WHEN g.a >= 0.55 THEN 'BULLISH'
            WHEN g.a >= 0.45 THEN 'NEUTRAL' WHEN g.a >= 0.40 THEN 'BEARISH' ELSE 'STRONG_BEARISH' END AS regime,
       CASE WHEN g.n IS NULL THEN 3 WHEN g.a >= 0.60 AND g.c > 0.5 THEN 5 WHEN g.a >= 0.55 THEN 4
            WHEN g.a >= 0.45 THEN 3 WHEN g.a >= 0.40 THEN 2 ELSE 1 END AS regime_score,
       coalesce(t.top_sectors, []) AS top_sectors, coalesce(t.bottom_sectors, []) AS bottom_sectors
FROM dates d LEFT JOIN breadth b ON b.trading_date = d.trading_date
LEFT JOIN regime g ON g.trading_date = d.trading_date
LEFT JOIN tops t ON t.trading_date = d.trading_date
