-- Natural keys that come more than once.
WITH keyed (table_name, console, key_1, key_2, rest, delivered_on) AS (
    SELECT 'raw_games', source_folder, gameid, '',
           [title, platform, developers, publishers, genres, supported_languages, release_date], delivered_on
    FROM raw_games
    UNION ALL SELECT 'raw_achievements', source_folder, achievementid, '', [gameid, title, description, rarity],
                     delivered_on FROM raw_achievements
    UNION ALL SELECT 'raw_players', source_folder, playerid, '', [nickname, country], delivered_on
              FROM raw_players
    UNION ALL SELECT 'raw_purchased_games', source_folder, playerid, '', [library], delivered_on
              FROM raw_purchased_games
    UNION ALL SELECT 'raw_history', source_folder, playerid, achievementid, [date_acquired], delivered_on
              FROM raw_history
    UNION ALL SELECT 'raw_prices', source_folder, gameid, date_acquired, [usd, eur, jpy], delivered_on
              FROM raw_prices
)
SELECT table_name, console, key_1, key_2, count(*) AS n_rows, count(DISTINCT rest) AS n_variants,
       count(DISTINCT delivered_on) AS n_deliveries
FROM keyed
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
