-- Games grouped by chains of equal or almost equal titles.
WITH RECURSIVE keys AS (
    SELECT DISTINCT title_key, regexp_replace(title_key, '[^0-9]', '', 'g') AS digits FROM title_keys
), shortened AS (
    SELECT title_key, digits, place, title_key[:place - 1] || title_key[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(title_key))) AS place FROM keys WHERE length(title_key) >= 10)
), close (a, b) AS (
    SELECT a.title_key, b.title_key FROM shortened a JOIN shortened b USING (digits, place, rest)
    UNION
    SELECT s.title_key, k.title_key FROM shortened s JOIN keys k ON k.title_key = s.rest AND k.digits = s.digits
    WHERE length(k.title_key) >= 10
), links (title_key, partner) AS (
    SELECT a, b FROM close UNION SELECT b, a FROM close
), reached (title_key, origin) AS (
    SELECT title_key, title_key FROM keys
    UNION
    SELECT partner, origin FROM reached JOIN links USING (title_key) WHERE origin < partner
), named AS (
    SELECT title_key, min(origin) AS family_key FROM reached GROUP BY ALL
)
SELECT console, gameid, title_key, family_key, count(*) OVER (PARTITION BY family_key) AS family_games,
       count(DISTINCT console) OVER (PARTITION BY family_key) AS family_consoles
FROM title_keys JOIN named USING (title_key)
