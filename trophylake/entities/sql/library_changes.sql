-- Games that entered or left a library between two snapshots, with their price at the time.
WITH compared AS (
    SELECT *, lag(as_of) OVER life AS previous_on, lag(games) OVER life AS previous_games
    FROM library_snapshots
    WINDOW life AS (PARTITION BY console, playerid ORDER BY as_of)
    QUALIFY previous_on IS NOT NULL
), members AS (
    SELECT *, unnest(games || previous_games) AS gameid FROM compared
)
SELECT m.console, playerid, as_of AS seen_on, m.gameid,
       CASE WHEN list_contains(games, m.gameid) THEN 'added' ELSE 'removed' END AS change, previous_on, price
FROM members m
LEFT JOIN price_versions v
       ON (v.console, v.gameid) = (m.console, m.gameid) AND as_of BETWEEN start_date AND coalesce(end_date, 'infinity')
WHERE list_contains(games, m.gameid) <> list_contains(previous_games, m.gameid)
