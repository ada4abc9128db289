-- A player-to-game edge per distinct line.
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       CAST(json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
                        'team_abbreviation', team_abbreviation) AS VARCHAR) AS properties
FROM (SELECT DISTINCT * FROM game_details)
