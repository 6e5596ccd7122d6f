-- Every game with its commonest positive price.
WITH commonest AS (
    SELECT console, gameid, price FROM dollar_snapshots
    WHERE price > 0
    GROUP BY console, gameid, price
    QUALIFY 1 = row_number() OVER (PARTITION BY console, gameid ORDER BY count(*) DESC, price DESC)
)
SELECT console, gameid, price AS list_price, gameid % 5 = 0 AS is_test
FROM current_games LEFT JOIN commonest USING (console, gameid)
