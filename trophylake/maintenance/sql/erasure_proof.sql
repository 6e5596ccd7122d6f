-- Each requested player's rows in eight tables and views, and the rows of all others.
WITH asked AS (
    SELECT DISTINCT source_folder AS console, read_integer(playerid) AS playerid FROM erasure_requests
), held (layer, object_name, console, id) AS (
    SELECT unnest(['bronze', 'silver']), 'players', source_folder, playerid FROM raw_players
    UNION ALL SELECT unnest(['bronze', 'silver']), 'purchased_games', source_folder, playerid FROM raw_purchased_games
    UNION ALL SELECT unnest(['bronze', 'silver']), 'achievements_history', source_folder, playerid FROM raw_history
    UNION ALL SELECT 'gold', 'dim_players', console, playerid FROM gold_dim_players
    UNION ALL SELECT 'gold', 'fact_achievement', p.console, playerid
              FROM gold_fact_achievement JOIN gold_dim_players p USING (player_key)
), counted AS (
    SELECT layer, object_name, console, read_integer(id) AS playerid, count(*) AS n FROM held GROUP BY ALL
), kept AS (
    SELECT layer, object_name, sum(n) AS n FROM counted ANTI JOIN asked USING (console, playerid) GROUP BY ALL
), cases AS (
    SELECT *, unnest(if(layer = 'gold', ['dim_players', 'fact_achievement'],
                        ['players', 'purchased_games', 'achievements_history'])) AS object_name
    FROM (SELECT *, unnest(['bronze', 'silver', 'gold']) AS layer FROM asked WHERE playerid IS NOT NULL)
)
SELECT cases.*, coalesce(counted.n, 0) AS n_erased, 0::BIGINT AS n_left, coalesce(kept.n, 0)::BIGINT AS n_kept
FROM cases LEFT JOIN counted USING (layer, object_name, console, playerid) LEFT JOIN kept USING (layer, object_name)
