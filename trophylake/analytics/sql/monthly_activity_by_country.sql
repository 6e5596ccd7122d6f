-- Players and unlocks per month, under the country that the profile named on the day of each unlock.
SELECT u.console, date_trunc('month', unlocked_on)::DATE AS month, coalesce(country, 'N/A') AS country,
       count(DISTINCT u.playerid) AS n_players, count(*) AS n_unlocks
FROM first_unlocks u
LEFT JOIN player_country_history c
       ON c.console = u.console AND c.playerid = u.playerid
      AND unlocked_on BETWEEN start_date AND coalesce(end_date, 'infinity')
GROUP BY 1, 2, 3
