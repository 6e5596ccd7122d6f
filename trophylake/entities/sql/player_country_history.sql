-- The periods during which each player's profile named one country.
WITH daily AS (
    SELECT * FROM player_profiles
    QUALIFY 1 = row_number() OVER (
        PARTITION BY console, playerid, delivered_on ORDER BY nickname DESC, country DESC)
), moves AS (
    SELECT * FROM daily
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY console, playerid ORDER BY delivered_on)
)
SELECT console, playerid, (row_number() OVER life)::INT AS version_no, country,
       delivered_on AS start_date, lead(delivered_on) OVER life - 1 AS end_date
FROM moves
WINDOW life AS (PARTITION BY console, playerid ORDER BY delivered_on)
