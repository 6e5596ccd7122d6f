-- What each player's library is worth, and the part of it that they never started.
WITH prices AS (SELECT * FROM price_versions WHERE end_date IS NULL AND price >= 0),
playable AS (SELECT DISTINCT console, gameid, true AS has_list FROM listed_achievements),
owned AS (
    SELECT console, playerid, gameid, price, has_list AND started_on IS NULL AS is_backlog
    FROM ownership
    LEFT JOIN prices USING (console, gameid)
    LEFT JOIN playable USING (console, gameid)
    LEFT JOIN game_starts USING (console, playerid, gameid)
)
SELECT console, playerid, count(gameid) AS n_owned, count(price) AS n_priced,
       coalesce(sum(price), 0)::DECIMAL(22, 2) AS library_value, count(*) FILTER (is_backlog) AS n_backlog,
       coalesce(sum(price) FILTER (is_backlog), 0)::DECIMAL(22, 2) AS backlog_value
FROM current_players LEFT JOIN owned USING (console, playerid)
GROUP BY ALL
