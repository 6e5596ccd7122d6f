-- The valid achievement definitions.
SELECT achievementid || '-' || source_folder AS unique_achievementid, achievementid, gameid,
       coalesce(trim(regexp_extract(title, '(?s)^"?(.*?)"?$', 1), ' '), 'N/A') AS title,
       coalesce(trim(regexp_extract(description, '(?s)^"?(.*?)"?$', 1), ' '), 'N/A') AS description,
       source_folder
FROM raw_achievements
WHERE gameid IS NOT NULL AND well_formed(achievementid)
