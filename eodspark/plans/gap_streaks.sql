-- Runs of at least three missing trading days, each at most three calendar days after the previous.
WITH missing AS (
WITH cal AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2024-01-01', DATE '2024-06-28' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
  WHERE isodow(CAST(d AS DATE)) <= 5
    AND CAST(d AS DATE) NOT IN (SELECT holiday FROM market_holidays WHERE holiday IS NOT NULL)
), wl AS (
  SELECT DISTINCT strptime(regexp_extract(regexp_extract(path, '[^/]*$'), '(\d{8})', 1), '%Y%m%d')::DATE AS day
  FROM watchlist_files WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '\d{8}')
)
SELECT 'bars' AS dataset, day AS missing_date, dayname(day) AS weekday FROM cal
WHERE day NOT IN (SELECT DISTINCT trading_date FROM equity_bars WHERE trading_date IS NOT NULL)
UNION ALL
SELECT 'watchlists', day, dayname(day) FROM cal WHERE day NOT IN (SELECT day FROM wl WHERE day IS NOT NULL)
), flagged AS (
  SELECT dataset, missing_date,
         CASE WHEN missing_date - lag(missing_date) OVER (PARTITION BY dataset ORDER BY missing_date) <= 3 THEN 0 ELSE 1 END AS brk
  FROM missing
), runs AS (
  SELECT dataset, missing_date, sum(brk) OVER (PARTITION BY dataset ORDER BY missing_date) AS run_id FROM flagged
)
SELECT dataset, min(missing_date) AS start_date, max(missing_date) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY dataset, run_id HAVING count(*) >= 3
