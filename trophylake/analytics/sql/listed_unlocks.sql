-- Unlocks of achievements that are on their game's list.
SELECT * FROM first_unlocks SEMI JOIN listed_achievements USING (console, achievementid)
