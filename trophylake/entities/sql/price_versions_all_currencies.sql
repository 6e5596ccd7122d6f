-- Price versions per game and currency, from each day's last snapshot.
WITH quotes AS (
    SELECT source_folder AS console, read_integer(gameid) AS gameid, read_date(date_acquired) AS seen_on,
           delivered_on, unnest(['USD', 'EUR', 'JPY']) AS currency,
           unnest([read_price(usd), read_price(eur), read_price(jpy)]) AS price
    FROM raw_prices
), daily AS (
    SELECT * FROM quotes
    WHERE gameid IS NOT NULL AND seen_on IS NOT NULL AND price IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY console, gameid, currency, seen_on ORDER BY delivered_on DESC, price DESC)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY console, gameid, currency ORDER BY seen_on)
            - row_number() OVER (PARTITION BY console, gameid, currency, price ORDER BY seen_on) AS island
    FROM daily
), runs AS (
    SELECT console, gameid, currency, price, island, min(seen_on) AS start_date, count(*) AS n_snapshots
    FROM islands
    GROUP BY ALL
)
SELECT console, gameid, currency, start_date, lead(start_date) OVER series - 1 AS end_date, price,
       lag(price) OVER series AS prev_price,
       CASE WHEN prev_price > 0 THEN (price - prev_price)::DOUBLE / prev_price::DOUBLE END AS change_ratio,
       n_snapshots
FROM runs
WINDOW series AS (PARTITION BY console, gameid, currency ORDER BY start_date)
