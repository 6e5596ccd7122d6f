-- One typed row per game, from its latest delivery.
WITH latest AS (
    SELECT *, read_integer(gameid) AS id
    FROM raw_games
    WHERE title IS NOT NULL AND id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_folder, id
        ORDER BY delivered_on DESC, title DESC, platform DESC, developers DESC, publishers DESC, genres DESC,
                 supported_languages DESC, release_date DESC)
), lists AS (
    SELECT text, list_filter(members, lambda member, place: list_position(members, member) = place) AS members
    FROM list_texts
)
SELECT source_folder AS console, id AS gameid, trim(title, ' ') AS title,
       CASE WHEN starts_with(platform, 'PS') THEN platform ELSE 'N/A' END AS platform,
       read_date(release_date) AS release_date,
       d.members AS developers, p.members AS publishers, g.members AS genres, l.members AS supported_languages,
       delivered_on
FROM latest
JOIN lists d ON d.text = coalesce(latest.developers, 'N/A')
JOIN lists p ON p.text = coalesce(latest.publishers, 'N/A')
JOIN lists g ON g.text = coalesce(latest.genres, 'N/A')
JOIN lists l ON l.text = coalesce(latest.supported_languages, 'N/A')
