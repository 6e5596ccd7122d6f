-- Price rows with a readable game, day and dollar price.
SELECT * FROM (
    SELECT source_folder AS console, read_integer(gameid) AS gameid, read_date(date_acquired) AS seen_on,
           read_price(usd) AS price, delivered_on
    FROM raw_prices
)
WHERE gameid IS NOT NULL AND seen_on IS NOT NULL AND price IS NOT NULL
