-- Distinct players of the last 1, 7 and 28 days.
WITH days AS (SELECT DISTINCT console, unlocked_on AS activity_date FROM active_days),
visits AS (SELECT *, min(unlocked_on) OVER (PARTITION BY console, playerid) AS first_day FROM active_days)
SELECT days.console, activity_date, count(*) FILTER (unlocked_on = activity_date) AS active_1d,
       count(DISTINCT playerid) FILTER (unlocked_on > activity_date - 7) AS active_7d,
       count(DISTINCT playerid) AS active_28d, count(*) FILTER (first_day = activity_date) AS n_new,
       active_1d / active_28d AS stickiness
FROM days JOIN visits ON visits.console = days.console AND unlocked_on BETWEEN activity_date - 27 AND activity_date
GROUP BY days.console, activity_date
