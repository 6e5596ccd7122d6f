-- History rows by the first lookup that loses them.
WITH priced AS (SELECT DISTINCT console, gameid, true AS has_price FROM price_versions),
judged AS (
    SELECT console, fact_key,
           CASE WHEN NOT well_formed(achievementid) THEN 'bad_achievement_id'
                WHEN playerid IS NULL THEN 'bad_player_id'
                WHEN date_acquired IS NULL THEN 'bad_date'
                WHEN player_key IS NULL THEN 'no_player'
                WHEN game_key IS NULL THEN 'no_game'
                WHEN achievement_key IS NULL THEN 'no_achievement'
                WHEN has_price IS NULL THEN 'no_price'
                WHEN price_key IS NULL THEN 'before_first_price'
                ELSE 'kept' END AS outcome
    FROM history_matches LEFT JOIN priced USING (console, gameid)
)
SELECT console, outcome, count(DISTINCT fact_key) AS n_history_rows,
       count(*) FILTER (outcome = 'kept') AS n_fact_rows
FROM judged
GROUP BY ALL
