-- Each usable report with the title, price and country of its day.
SELECT r.console, r.playerid, achievementid, r.gameid, acquired_on AS date_acquired, title, price, country
FROM unlock_reports r
LEFT JOIN current_games USING (console, gameid)
LEFT JOIN price_versions v
       ON v.console = r.console AND v.gameid = r.gameid
      AND acquired_on BETWEEN v.start_date AND coalesce(v.end_date, 'infinity')
LEFT JOIN player_country_history c
       ON c.console = r.console AND c.playerid = r.playerid
      AND acquired_on BETWEEN c.start_date AND coalesce(c.end_date, 'infinity')
