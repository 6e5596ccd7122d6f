-- How many players of each monthly cohort are active in later months.
WITH months AS (
    SELECT DISTINCT console, playerid, date_trunc('month', unlocked_on)::DATE AS active_month FROM first_unlocks
), cohorts AS (
    SELECT *, min(active_month) OVER (PARTITION BY console, playerid) AS cohort_month FROM months
), sizes AS (SELECT console, cohort_month, count(DISTINCT playerid) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT console, cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
       count(*) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM cohorts JOIN sizes USING (console, cohort_month)
GROUP BY console, cohort_month, active_month, cohort_size
