-- Each game's title as lower-case letters and numbers.
SELECT console, gameid, regexp_replace(lower(title), '[^\p{L}\p{N}]', '', 'g') AS title_key
FROM current_games
WHERE title_key <> ''
