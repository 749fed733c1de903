-- Weekdays of 2024-01-01 .. 2024-06-28, not after 2024-06-28, with no bars loaded.
SELECT CAST(d AS DATE) AS load_date
FROM range(DATE '2024-01-01', DATE '2024-06-28' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
WHERE isodow(CAST(d AS DATE)) <= 5
  AND CAST(d AS DATE) NOT IN (SELECT DISTINCT trading_date FROM equity_bars WHERE trading_date IS NOT NULL)
