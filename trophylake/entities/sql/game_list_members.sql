-- Every member of every delivered list, with its position.
WITH lists AS (
    SELECT source_folder AS console, gameid,
           unnest(['developers', 'publishers', 'genres', 'supported_languages']) AS list_name,
           coalesce(unnest([developers, publishers, genres, supported_languages]), 'N/A') AS text
    FROM raw_games
)
SELECT console, gameid, list_name, generate_subscripts(members, 1)::INT AS member_no, unnest(members) AS member
FROM lists JOIN list_texts USING (text)
