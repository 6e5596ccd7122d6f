-- Each distinct list text of the catalogue, read both ways.
WITH texts AS (
    SELECT DISTINCT coalesce(unnest([developers, publishers, genres, supported_languages]), 'N/A') AS text,
           $$(?s:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")$$ AS name
    FROM raw_games
)
SELECT text,
       [piece FOR piece IN string_split(regexp_replace(text, '[][''" ]', '', 'g'), ',') IF piece <> ''] AS compact,
       CASE WHEN regexp_full_match(text, ' *\[ *(' || name || ' *(, *' || name || ' *)*)?\] *')
            THEN list_filter(
                [trim(regexp_replace(quoted[2:-2], '(?s)\\(.)', '\1', 'g'), ' ')
                 FOR quoted IN regexp_extract_all(text, name)],
                lambda member: member <> '')
            ELSE compact END AS members
FROM texts
