-- How many of a game's players reach each quarter of its achievements.
SELECT console, gameid, n_listed, count(*) AS n_players,
       count(*) FILTER (4 * n_unlocked >= n_listed) AS n_reached_25,
       count(*) FILTER (2 * n_unlocked >= n_listed) AS n_reached_50,
       count(*) FILTER (4 * n_unlocked >= 3 * n_listed) AS n_reached_75,
       count(completed_on) AS n_reached_100,
       avg(completed_on - started_on) AS mean_days_to_complete
FROM player_game_completion
GROUP BY console, gameid, n_listed
