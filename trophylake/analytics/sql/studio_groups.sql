-- Studios grouped by chains of shared games.
WITH RECURSIVE credits AS (
    SELECT * FROM (SELECT DISTINCT console, gameid, unnest(developers || publishers) AS studio FROM current_games)
    WHERE studio NOT IN ('N/A', 'None')
), links AS (
    SELECT DISTINCT a.studio, b.studio AS partner FROM credits a JOIN credits b USING (console, gameid)
), reached (studio, origin) AS (
    SELECT studio, studio FROM links GROUP BY studio HAVING studio = min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (studio) WHERE origin < partner
), named AS (
    SELECT studio, min(origin) AS group_name FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_name, count(DISTINCT studio) AS group_studios, count(DISTINCT (console, gameid)) AS group_games
    FROM credits JOIN named USING (studio)
    GROUP BY ALL
)
SELECT studio, group_name, group_studios, group_games FROM named JOIN sizes USING (group_name)
