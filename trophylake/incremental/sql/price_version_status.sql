-- The final price versions, compared with those known before the last batch of deliveries.
WITH earlier_changes AS (
    SELECT * FROM dollar_snapshots
    WHERE delivered_on < '2024-07-01'
    QUALIFY price IS DISTINCT FROM lag(price) OVER (
        PARTITION BY console, gameid ORDER BY seen_on, delivered_on, price)
), earlier AS (
    SELECT console, gameid, price, seen_on AS start_date,
           lead(seen_on) OVER (PARTITION BY console, gameid ORDER BY seen_on, delivered_on, price) - 1 AS end_date
    FROM earlier_changes
)
SELECT console AS source_folder, gameid, price, 'USD' AS currency, start_date, end_date,
       CASE (SELECT bool_or(e.end_date IS NOT DISTINCT FROM v.end_date)
             FROM earlier e
             WHERE e.console = v.console AND e.gameid = v.gameid AND e.price = v.price
               AND e.start_date = v.start_date)
            WHEN true THEN 'kept' WHEN false THEN 'end_changed' ELSE 'new' END AS status
FROM price_versions v
