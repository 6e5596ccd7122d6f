-- How rare each achievement is among the players of its game.
WITH unlockers AS (SELECT console, achievementid, count(*) AS n FROM listed_unlocks GROUP BY ALL),
players AS (SELECT console, gameid, count(DISTINCT playerid) AS n FROM listed_unlocks GROUP BY ALL)
SELECT console, achievementid, gameid, coalesce(unlockers.n, 0) AS n_unlockers,
       coalesce(players.n, 0) AS n_game_players, n_unlockers / players.n AS unlock_rate,
       rank() OVER (PARTITION BY console, gameid ORDER BY n_unlockers) AS rarity_rank
FROM listed_achievements
LEFT JOIN unlockers USING (console, achievementid)
LEFT JOIN players USING (console, gameid)
