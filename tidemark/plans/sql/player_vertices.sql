-- A vertex per player over all lines.
SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type,
       CAST(json_object('player_name', MAX(player_name), 'number_of_games', COUNT(*), 'total_points', SUM(pts),
                        'teams', list(DISTINCT team_id ORDER BY team_id)) AS VARCHAR) AS properties
FROM game_details GROUP BY player_id
