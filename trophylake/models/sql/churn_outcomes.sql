-- The players active from April through September 2024, and whether they stayed away for the next quarter.
SELECT console, playerid,
       (DATE '2024-10-01' - max(unlocked_on) FILTER (unlocked_on < '2024-10-01'))::INT AS idle_days,
       NOT bool_or(unlocked_on BETWEEN '2024-10-01' AND '2024-12-31') AS churned, playerid % 5 = 0 AS is_test
FROM first_unlocks
GROUP BY console, playerid
HAVING bool_or(unlocked_on BETWEEN '2024-04-01' AND '2024-09-30')
