-- Per game, the unlock reports whose date can't be right.
WITH judged AS (
    SELECT console, gameid,
           CASE WHEN acquired_on IS NULL THEN 'unreadable'
                WHEN acquired_on = '1970-01-01' THEN 'placeholder'
                WHEN acquired_on > h.delivered_on THEN 'after_delivery'
                WHEN acquired_on < release_date THEN 'before_release' END AS fault
    FROM typed_history h LEFT JOIN current_games USING (console, gameid)
    WHERE gameid IS NOT NULL
)
SELECT console, gameid, count(*) AS n_reports,
       count(*) FILTER (fault = 'unreadable') AS n_unreadable,
       count(*) FILTER (fault = 'placeholder') AS n_placeholder,
       count(*) FILTER (fault = 'after_delivery') AS n_after_delivery,
       count(*) FILTER (fault = 'before_release') AS n_before_release
FROM judged
GROUP BY console, gameid
HAVING count(fault) > 0
