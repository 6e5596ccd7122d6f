-- Cleaned games with their key and their arrays.
SELECT row_number() OVER (
           ORDER BY unique_gameid, title, subplatform, release_date NULLS FIRST,
                    coalesce(array_to_string(developers, ','), ''), coalesce(array_to_string(publishers, ','), ''),
                    coalesce(array_to_string(genres, ','), ''),
                    coalesce(array_to_string(supported_languages, ','), '')) AS game_key,
       gameid, title, platform AS console, subplatform AS platform, release_date,
       developers, publishers, genres, supported_languages
FROM silver_games_titles
