-- What the audit reports of a sound star: no findings but ids that were delivered more than once.
WITH ids (view_name, console, id) AS (
    SELECT 'dim_players', console, (read_integer(playerid))::TEXT FROM gold_dim_players
    UNION ALL SELECT 'dim_games', console, (read_integer(gameid))::TEXT FROM gold_dim_games
    UNION ALL SELECT 'dim_achievement', console, achievementid FROM gold_dim_achievement
), checks AS (
    SELECT view_name, n_rows, unnest(CASE split_part(view_name, '_', 1)
        WHEN 'dim' THEN ['repeated_or_skipped_key']
        WHEN 'bridge' THEN ['dangling_game_key', 'dangling_' || split_part(view_name, '_', -1) || '_key']
        WHEN 'fact' THEN ['dangling_game_key', 'dangling_player_key', 'dangling_price_key',
                          'dangling_achievement_key', 'price_not_in_force'] END) AS check_name
    FROM gold_view_sizes
    WHERE n_rows > 0
)
SELECT view_name, check_name, n_rows, 0::BIGINT AS n_findings FROM checks
UNION ALL
SELECT view_name, 'repeated_natural_id', count(*), count(id) - count(DISTINCT console || '/' || id)
FROM ids GROUP BY view_name
