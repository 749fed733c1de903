-- Per dataset: missing days, recent (last 30 days) against older, and days due for refill.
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
), ds AS (SELECT * FROM (VALUES ('bars', 30), ('watchlists', 7)) AS v(dataset, refill_days))
SELECT ds.dataset,
       count(m.missing_date) AS total_gaps,
       count(m.missing_date) FILTER (WHERE m.missing_date >= DATE '2024-06-28' - INTERVAL 30 DAY) AS recent,
       count(m.missing_date) FILTER (WHERE m.missing_date < DATE '2024-06-28' - INTERVAL 30 DAY) AS older,
       count(m.missing_date) FILTER (WHERE m.missing_date >= DATE '2024-06-28' - ds.refill_days * INTERVAL 1 DAY) AS due_for_refill
FROM ds LEFT JOIN missing m ON m.dataset = ds.dataset
GROUP BY ds.dataset
