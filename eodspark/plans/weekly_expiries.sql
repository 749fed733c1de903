-- Per trading date: the next two Thursdays strictly after it.
WITH dates AS (SELECT DISTINCT trading_date AS d FROM equity_bars)
SELECT d AS as_of_date, CAST(k AS INTEGER) AS n,
       CAST(d + ((4 - isodow(d) + 6) % 7 + 1) * INTERVAL 1 DAY + (k - 1) * INTERVAL 7 DAY AS DATE) AS expiry
FROM dates, range(1, 3) AS t(k)
