-- Ids that rows point to but that their own export never delivered.
WITH library_games AS (
    SELECT source_folder, delivered_on,
           unnest(list_distinct([read_integer(piece) FOR piece IN
                                 string_split(regexp_replace(library, '[][ \t\r\n]', '', 'g'), ',')])) AS gameid
    FROM raw_purchased_games
), pointers (relation, console, id, delivered_on) AS (
    SELECT 'history_player', source_folder, read_integer(playerid)::VARCHAR, delivered_on FROM raw_history
    UNION ALL SELECT 'library_player', source_folder, read_integer(playerid)::VARCHAR, delivered_on
              FROM raw_purchased_games
    UNION ALL SELECT 'history_achievement', source_folder, achievementid, delivered_on
              FROM raw_history WHERE well_formed(achievementid)
    UNION ALL SELECT 'achievement_game', source_folder, read_integer(gameid)::VARCHAR, delivered_on
              FROM raw_achievements
    UNION ALL SELECT 'price_game', source_folder, read_integer(gameid)::VARCHAR, delivered_on FROM raw_prices
    UNION ALL SELECT 'library_game', source_folder, gameid::VARCHAR, delivered_on FROM library_games
), known (kind, console, id) AS (
    SELECT 'player', source_folder, read_integer(playerid)::VARCHAR FROM raw_players
    UNION ALL SELECT 'game', source_folder, read_integer(gameid)::VARCHAR FROM raw_games
    UNION ALL SELECT 'achievement', source_folder, achievementid FROM raw_achievements
)
SELECT relation, console, id AS missing_id, count(*) AS n_rows, min(delivered_on) AS first_seen
FROM (SELECT *, split_part(relation, '_', 2) AS kind FROM pointers WHERE id IS NOT NULL)
ANTI JOIN known USING (kind, console, id)
GROUP BY ALL
