-- History rows with the labels of their player, game and achievement as last delivered, and their day's price.
-- Outer joins and a last filter keep DuckDB from first joining the dimensions with each other, by console alone.
WITH games AS (
    SELECT source_folder AS console, read_integer(gameid) AS gameid,
           first(title ORDER BY delivered_on DESC, title DESC) AS game_title
    FROM raw_games
    WHERE title IS NOT NULL
    GROUP BY 1, 2
), achievements AS (
    SELECT source_folder AS console, achievementid,
           first(cleaned ORDER BY delivered_on DESC, gameid DESC, cleaned DESC) AS achievement_title
    FROM (
        SELECT *, coalesce(trim(regexp_extract(title, '(?s)^"?(.*?)"?$', 1), ' '), 'N/A') AS cleaned
        FROM raw_achievements
        WHERE gameid IS NOT NULL
    )
    GROUP BY 1, 2
)
SELECT fact_key, date_acquired, console, playerid::VARCHAR AS playerid, nickname, country, game_title,
       achievementid, achievement_title, price
FROM numbered_history
LEFT JOIN current_players USING (console, playerid)
LEFT JOIN games USING (console, gameid)
LEFT JOIN achievements USING (console, achievementid)
LEFT JOIN price_versions USING (console, gameid)
WHERE coalesce(nickname || game_title || achievement_title IS NOT NULL
               AND date_acquired BETWEEN start_date AND coalesce(end_date, 'infinity'), false)
