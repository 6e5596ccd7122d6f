-- Rows into and out of cleaning, per table and console.
WITH layered (table_name, console, layer) AS (
    SELECT 'games_titles', source_folder, 'bronze' FROM raw_games
    UNION ALL SELECT 'achievements', source_folder, 'bronze' FROM raw_achievements
    UNION ALL SELECT 'games_prices', source_folder, 'bronze' FROM raw_prices
    UNION ALL SELECT 'achievements_history', source_folder, 'bronze' FROM raw_history
    UNION ALL SELECT 'purchased_games', source_folder, 'bronze' FROM raw_purchased_games
    UNION ALL SELECT 'players', source_folder, 'bronze' FROM raw_players
    UNION ALL SELECT 'games_titles', platform, 'silver' FROM silver_games_titles
    UNION ALL SELECT 'achievements', source_folder, 'silver' FROM silver_achievements
    UNION ALL SELECT 'games_prices', source_folder, 'silver' FROM silver_games_prices
    UNION ALL SELECT 'achievements_history', source_folder, 'silver' FROM silver_achievements_history
    UNION ALL SELECT 'purchased_games', source_folder, 'silver' FROM silver_purchased_games
    UNION ALL SELECT 'players', source_folder, 'silver' FROM silver_players
)
SELECT table_name, console,
       count(*) FILTER (layer = 'bronze') AS n_bronze, count(*) FILTER (layer = 'silver') AS n_silver
FROM layered
GROUP BY ALL
