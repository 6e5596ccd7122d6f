-- Missing, blank, distinct and unreadable values per table, console and column.
WITH cells AS (
    SELECT 'raw_games' AS table_name, * FROM raw_games UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        gameid, title, platform, developers, publishers, genres, supported_languages, release_date))
    UNION ALL SELECT 'raw_achievements', * FROM raw_achievements
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (achievementid, gameid, title, description, rarity))
    UNION ALL SELECT 'raw_history', * FROM raw_history
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (playerid, achievementid, date_acquired))
    UNION ALL SELECT 'raw_players', * FROM raw_players
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (playerid, nickname, country))
    UNION ALL SELECT 'raw_prices', * FROM raw_prices
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (gameid, usd, eur, jpy, date_acquired))
    UNION ALL SELECT 'raw_purchased_games', * FROM raw_purchased_games
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (playerid, library))
)
SELECT table_name, source_folder AS console, column_name, count(*) AS n_rows,
       count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (trim(value, ' ') = '') AS n_blank,
       count(DISTINCT value) AS n_distinct, max(length(value)) AS max_length,
       count(value) - CASE WHEN column_name IN ('gameid', 'playerid') THEN count(read_integer(value))
                           WHEN column_name IN ('release_date', 'date_acquired') THEN count(read_date(value))
                           WHEN column_name IN ('usd', 'eur', 'jpy') THEN count(read_price(value))
                           WHEN column_name = 'achievementid' THEN count(*) FILTER (well_formed(value))
                      END AS n_unreadable
FROM cells
GROUP BY table_name, source_folder, column_name
