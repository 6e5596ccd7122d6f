-- The game dimension.
SELECT game_key, gameid, title, console, platform, release_date FROM keyed_games
