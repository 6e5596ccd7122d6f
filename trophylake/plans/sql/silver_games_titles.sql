-- The cleaned game catalogue.
SELECT concat_ws('-', gameid, source_folder) AS unique_gameid, coalesce(gameid, 'N/A') AS gameid, title,
       source_folder AS platform,
       CASE WHEN starts_with(raw_games.platform, 'PS') THEN raw_games.platform ELSE 'N/A' END AS subplatform,
       d.compact AS developers, p.compact AS publishers, g.compact AS genres, l.compact AS supported_languages,
       read_date(release_date) AS release_date
FROM raw_games
JOIN list_texts d ON d.text = coalesce(raw_games.developers, 'N/A')
JOIN list_texts p ON p.text = coalesce(raw_games.publishers, 'N/A')
JOIN list_texts g ON g.text = coalesce(raw_games.genres, 'N/A')
JOIN list_texts l ON l.text = coalesce(raw_games.supported_languages, 'N/A')
WHERE title IS NOT NULL
