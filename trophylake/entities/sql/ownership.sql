-- One row per player and game in their latest snapshot.
WITH latest AS (
    SELECT * FROM library_snapshots QUALIFY as_of = max(as_of) OVER (PARTITION BY console, playerid)
)
SELECT console, playerid, unnest(games) AS gameid, as_of FROM latest
