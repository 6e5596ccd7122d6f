-- Each delivery's size against the median of the eight before it, and the deliveries that never came.
WITH delivered (table_name, console, delivered_on) AS (
    SELECT 'raw_games', source_folder, delivered_on FROM raw_games
    UNION ALL SELECT 'raw_achievements', source_folder, delivered_on FROM raw_achievements
    UNION ALL SELECT 'raw_history', source_folder, delivered_on FROM raw_history
    UNION ALL SELECT 'raw_players', source_folder, delivered_on FROM raw_players
    UNION ALL SELECT 'raw_prices', source_folder, delivered_on FROM raw_prices
    UNION ALL SELECT 'raw_purchased_games', source_folder, delivered_on FROM raw_purchased_games
), compared AS (
    SELECT *, (delivered_on - lag(delivered_on) OVER series)::INT AS days_since_previous,
           median(n_rows) OVER (series ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM (SELECT *, count(*) AS n_rows FROM delivered GROUP BY ALL)
    WINDOW series AS (PARTITION BY table_name, console ORDER BY delivered_on)
), due AS (
    SELECT unnest(generate_series(delivered_on, greatest(delivered_on, next_on - 4), INTERVAL 7 DAY))::DATE AS due_on
    FROM (SELECT *, lead(delivered_on) OVER (ORDER BY delivered_on) AS next_on
          FROM (SELECT DISTINCT delivered_on FROM delivered))
)
SELECT *, CASE WHEN usual_rows IS NULL THEN 'first'
               WHEN (n_rows - usual_rows) ** 2 <= 16 * usual_rows THEN 'usual'
               WHEN n_rows > 1.5 * usual_rows THEN 'high'
               WHEN 1.5 * n_rows < usual_rows THEN 'low'
               ELSE 'usual' END AS verdict
FROM compared
UNION ALL
SELECT *, 0, NULL, NULL, 'missing' FROM (
    SELECT table_name, console, due_on FROM compared JOIN due ON usual_rows IS NULL AND due_on > delivered_on
    EXCEPT SELECT * FROM delivered
)
