-- Pairs of players who share at least 80% of the games that either owns.
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY console, playerid) AS n_games FROM ownership QUALIFY n_games >= 5
)
SELECT console, a.playerid AS playerid_a, b.playerid AS playerid_b, count(*) AS n_shared,
       n_shared / (a.n_games + b.n_games - n_shared) AS jaccard
FROM owned a JOIN owned b USING (console, gameid)
WHERE a.playerid < b.playerid
GROUP BY console, a.playerid, b.playerid, a.n_games, b.n_games
HAVING 5 * n_shared >= 4 * (a.n_games + b.n_games - n_shared)
