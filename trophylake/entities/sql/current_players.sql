-- One row per player, from their latest delivery.
SELECT console, playerid, nickname, country,
       min(delivered_on) OVER (PARTITION BY console, playerid) AS first_delivered_on,
       delivered_on AS last_delivered_on
FROM player_profiles
QUALIFY 1 = row_number() OVER (
    PARTITION BY console, playerid ORDER BY delivered_on DESC, nickname DESC, country DESC)
