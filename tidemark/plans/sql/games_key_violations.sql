-- Game ids that occur more than once.
SELECT game_id, CAST(COUNT(*) AS BIGINT) AS rows FROM games GROUP BY game_id HAVING COUNT(*) > 1
