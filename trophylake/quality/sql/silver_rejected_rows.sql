-- The rows that cleaning drops, each with the first reason that applies.
WITH judged (table_name, console, delivered_on, natural_id, fault) AS (
    SELECT 'raw_games', source_folder, delivered_on, gameid, CASE WHEN title IS NULL THEN ['null_title', title] END
    FROM raw_games
    UNION ALL
    SELECT 'raw_achievements', source_folder, delivered_on, achievementid,
           CASE WHEN NOT well_formed(achievementid) THEN ['bad_achievement_id', achievementid]
                WHEN gameid IS NULL THEN ['null_game_id', gameid] END
    FROM raw_achievements
    UNION ALL
    SELECT 'raw_prices', source_folder, delivered_on, gameid,
           CASE WHEN usd IS NULL THEN ['null_price', usd]
                WHEN read_price(usd) IS NULL THEN ['bad_price', usd]
                WHEN read_integer(gameid) IS NULL THEN ['bad_game_id', gameid]
                WHEN read_date(date_acquired) IS NULL THEN ['bad_date', date_acquired] END
    FROM raw_prices
)
SELECT table_name, console, delivered_on, natural_id, fault[1] AS reason, fault[2] AS bad_value
FROM judged
WHERE fault IS NOT NULL
