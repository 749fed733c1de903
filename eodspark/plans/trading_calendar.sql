-- Weekdays of 2024-01-01 .. 2024-06-28 that are not exchange holidays.
SELECT CAST(d AS DATE) AS trade_date
FROM range(DATE '2024-01-01', DATE '2024-06-28' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
WHERE isodow(CAST(d AS DATE)) <= 5
  AND CAST(d AS DATE) NOT IN (SELECT holiday FROM market_holidays WHERE holiday IS NOT NULL)
