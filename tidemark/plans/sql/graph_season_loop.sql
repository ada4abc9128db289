-- Edges of players to games and between players, over all seasons at once.
SELECT * FROM (
    SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
           CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
           CAST(json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
                            'team_abbreviation', team_abbreviation) AS VARCHAR) AS properties
    FROM (SELECT DISTINCT * FROM game_details)
)
UNION ALL
SELECT * FROM (
    WITH l AS (SELECT DISTINCT game_id, player_id, team_abbreviation, pts FROM game_details),
    pairs AS (
        SELECT a.player_id AS s, b.player_id AS o, a.team_abbreviation AS st, b.team_abbreviation AS ot, a.pts AS sp, b.pts AS op,
               CASE WHEN a.team_abbreviation IS NOT NULL AND b.team_abbreviation IS NOT NULL
                     AND a.team_abbreviation = b.team_abbreviation THEN 'shares_team' ELSE 'plays_against' END AS edge_type
        FROM l a JOIN l b ON a.game_id = b.game_id AND a.player_id <> b.player_id
    )
    SELECT CAST(s AS VARCHAR) AS subject_identifier, 'player' AS subject_type, CAST(o AS VARCHAR) AS object_identifier,
           'player' AS object_type, edge_type,
           CAST(json_object('num_games', COUNT(*), 'subject_points', SUM(sp), 'object_points', SUM(op)) AS VARCHAR) AS properties
    FROM pairs GROUP BY s, o, edge_type
)
