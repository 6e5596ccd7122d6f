-- Each console's prices on every calendar day.
WITH calendar AS (
    SELECT console, unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY))::DATE AS price_date
    FROM price_versions
    GROUP BY console
), game_days AS (
    SELECT c.console, price_date, price, start_date,
           max(price) OVER (PARTITION BY c.console, gameid ORDER BY price_date) AS highest
    FROM calendar c
    JOIN price_versions v
      ON v.console = c.console AND price_date BETWEEN start_date AND coalesce(end_date, 'infinity')
)
SELECT console, price_date, count(*) AS n_games, avg(price)::DOUBLE AS avg_price,
       count(*) FILTER (start_date = price_date) AS n_started, count(*) FILTER (price < highest) AS n_marked_down
FROM game_days
GROUP BY ALL
