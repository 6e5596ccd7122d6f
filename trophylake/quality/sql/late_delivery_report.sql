-- How many days after the unlock each delivery's reports arrived.
WITH lags AS (
    SELECT *, (delivered_on - acquired_on)::INT AS days FROM typed_history WHERE acquired_on IS NOT NULL
)
SELECT console, delivered_on, count(*) AS n_rows, count(*) FILTER (days > 7) AS n_late,
       list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_lag,
       list(days ORDER BY days)[(count(*) * 99 + 99) // 100] AS p99_lag,
       max(days) AS max_lag, count(DISTINCT date_trunc('month', acquired_on)) AS n_months_touched
FROM lags
GROUP BY ALL
