-- The price dimension.
SELECT row_number() OVER (ORDER BY gameid || '-' || console, start_date, delivered_on, price) AS price_key,
       gameid, console, price, 'USD' AS currency, start_date, end_date
FROM price_versions
