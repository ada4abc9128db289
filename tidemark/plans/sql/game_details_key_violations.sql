-- (game, team, player) values that repeat or have a NULL part.
SELECT game_id, team_id, player_id, CAST(COUNT(*) AS BIGINT) AS lines
FROM game_details GROUP BY game_id, team_id, player_id
HAVING COUNT(*) > 1 OR game_id IS NULL OR team_id IS NULL OR player_id IS NULL
