-- History rows that name a player, a game and a day.
SELECT * FROM typed_history WHERE playerid IS NOT NULL AND gameid IS NOT NULL AND acquired_on IS NOT NULL
