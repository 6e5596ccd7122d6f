-- The current price of one title on each console.
SELECT title_key, min(price) FILTER (console = 'playstation') AS playstation_price,
       min(price) FILTER (console = 'steam') AS steam_price, min(price) FILTER (console = 'xbox') AS xbox_price,
       (greatest(playstation_price, steam_price, xbox_price) - min(price))::DECIMAL(12, 2) AS price_gap,
       first(console ORDER BY price, console) AS cheapest_console
FROM title_keys JOIN price_versions USING (console, gameid)
WHERE end_date IS NULL AND price > 0 AND console IN ('playstation', 'steam', 'xbox')
GROUP BY title_key
HAVING count(DISTINCT console) > 1
