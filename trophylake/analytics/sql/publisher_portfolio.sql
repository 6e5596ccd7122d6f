-- Each publisher's games, copies, owners and share of list-price value.
WITH published AS (
    SELECT console, gameid, len(publishers) AS n_publishers, unnest(publishers) AS publisher_name
    FROM current_games
), prices AS (SELECT * FROM price_versions WHERE end_date IS NULL AND price >= 0)
SELECT publisher_name, count(DISTINCT (console, gameid)) AS n_games, count(playerid) AS n_copies,
       count(DISTINCT (console, playerid)) FILTER (playerid IS NOT NULL) AS n_owners,
       coalesce(sum(price::DOUBLE / n_publishers) FILTER (playerid IS NOT NULL), 0) AS list_value
FROM published
LEFT JOIN ownership USING (console, gameid)
LEFT JOIN prices USING (console, gameid)
GROUP BY ALL
