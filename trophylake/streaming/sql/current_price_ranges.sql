-- Each game's open price version, with the range of all its snapshots.
WITH ranges AS (
    SELECT console, gameid, max(seen_on) AS last_seen, min(price) AS lowest_price, max(price) AS highest_price
    FROM dollar_snapshots
    GROUP BY ALL
)
SELECT console, gameid, price, start_date AS price_since, last_seen, lowest_price, highest_price
FROM price_versions JOIN ranges USING (console, gameid)
WHERE end_date IS NULL
