-- Player-to-team edges with distinct games and points for that team.
WITH l AS (SELECT DISTINCT game_id, player_id, team_id, pts FROM game_details)
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(team_id AS VARCHAR) AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type,
       CAST(json_object('num_games', COUNT(*), 'total_points', SUM(pts)) AS VARCHAR) AS properties
FROM l GROUP BY player_id, team_id
