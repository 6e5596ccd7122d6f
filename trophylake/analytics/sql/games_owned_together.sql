-- Pairs of games that at least five players both own.
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY console, gameid) AS n_owners,
           count(DISTINCT playerid) OVER (PARTITION BY console) AS n_players
    FROM ownership
)
SELECT console, a.gameid AS gameid_a, b.gameid AS gameid_b, count(*) AS n_both,
       a.n_owners AS n_a, b.n_owners AS n_b,
       n_both / (n_a + n_b - n_both) AS jaccard, n_both * a.n_players / (n_a * n_b) AS lift
FROM owned a JOIN owned b USING (console, playerid)
WHERE a.gameid < b.gameid
GROUP BY console, a.gameid, b.gameid, a.n_owners, b.n_owners, a.n_players
HAVING n_both >= 5
