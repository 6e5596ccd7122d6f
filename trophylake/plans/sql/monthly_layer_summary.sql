-- Per console and month: silver history rows, facts with their prices, and first unlocks.
WITH entries (console, day, n_silver_rows, n_facts, price, n_unlocks) AS (
    SELECT source_folder, date_acquired, 1, 0, 0, 0 FROM silver_achievements_history WHERE date_acquired IS NOT NULL
    UNION ALL SELECT f.console, date_acquired, 0, 1, price, 0
              FROM gold_fact_achievement f JOIN gold_dim_prices USING (price_key)
    UNION ALL SELECT console, unlocked_on, 0, 0, 0, 1 FROM first_unlocks
)
SELECT console, date_trunc('month', day)::DATE AS month, sum(n_silver_rows)::BIGINT AS n_silver_rows,
       sum(n_facts)::BIGINT AS n_facts, sum(price)::DECIMAL(22, 2) AS price_total, sum(n_unlocks)::BIGINT AS n_unlocks
FROM entries
GROUP BY ALL
