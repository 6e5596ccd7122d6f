-- Every history row with its fact key.
SELECT row_number() OVER (
           ORDER BY acquired_on NULLS FIRST, console, playerid NULLS FIRST, achievementid NULLS FIRST) AS fact_key,
       acquired_on AS date_acquired, console, playerid, achievementid, gameid
FROM typed_history
