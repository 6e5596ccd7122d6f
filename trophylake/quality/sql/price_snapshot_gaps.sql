-- Stretches of more than 35 days without a price snapshot.
SELECT console, gameid, seen_on AS last_seen,
       lead(seen_on) OVER (PARTITION BY console, gameid ORDER BY seen_on) AS next_seen,
       (coalesce(next_seen, max(seen_on) OVER ()) - seen_on)::INT AS gap_days
FROM (SELECT DISTINCT console, gameid, seen_on FROM dollar_snapshots)
QUALIFY gap_days > 35
