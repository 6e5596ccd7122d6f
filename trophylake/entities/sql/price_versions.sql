-- One row per change of a game's dollar price.
WITH changes AS (
    SELECT * FROM dollar_snapshots
    QUALIFY price IS DISTINCT FROM lag(price) OVER (
        PARTITION BY console, gameid ORDER BY seen_on, delivered_on, price)
)
SELECT console, gameid, price, seen_on AS start_date,
       lead(seen_on) OVER (PARTITION BY console, gameid ORDER BY seen_on, delivered_on, price) - 1 AS end_date,
       delivered_on
FROM changes
