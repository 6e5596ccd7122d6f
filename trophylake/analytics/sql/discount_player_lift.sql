-- Players who started a game in the week before and after each price cut.
SELECT console, gameid, start_date, price, prev_price,
       count(*) FILTER (started_on - start_date BETWEEN -7 AND -1) AS starters_before,
       count(*) FILTER (started_on - start_date BETWEEN 0 AND 6) AS starters_after,
       starters_after / nullif(starters_before, 0) AS lift
FROM price_versions_all_currencies LEFT JOIN game_starts USING (console, gameid)
WHERE currency = 'USD' AND prev_price > 0 AND price >= 0 AND price * 5 <= prev_price * 4
GROUP BY console, gameid, start_date, price, prev_price
