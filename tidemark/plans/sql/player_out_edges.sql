-- Player vertices joined to their player-to-player edges on identifier and type.
WITH l AS (SELECT DISTINCT game_id, player_id, team_abbreviation, pts FROM game_details),
pairs AS (
    SELECT a.player_id AS s, b.player_id AS o, a.team_abbreviation AS st, b.team_abbreviation AS ot, a.pts AS sp, b.pts AS op,
           CASE WHEN a.team_abbreviation IS NOT NULL AND b.team_abbreviation IS NOT NULL
                 AND a.team_abbreviation = b.team_abbreviation THEN 'shares_team' ELSE 'plays_against' END AS edge_type
    FROM l a JOIN l b ON a.game_id = b.game_id AND a.player_id <> b.player_id
),
pv AS (SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type,
       CAST(json_object('player_name', MAX(player_name), 'number_of_games', COUNT(*), 'total_points', SUM(pts),
                        'teams', list(DISTINCT team_id ORDER BY team_id)) AS VARCHAR) AS properties
FROM game_details GROUP BY player_id),
pe AS (SELECT CAST(s AS VARCHAR) AS subject_identifier, 'player' AS subject_type, CAST(o AS VARCHAR) AS object_identifier,
       'player' AS object_type, edge_type,
       CAST(json_object('num_games', COUNT(*), 'subject_points', SUM(sp), 'object_points', SUM(op)) AS VARCHAR) AS properties
FROM pairs GROUP BY s, o, edge_type)
SELECT v.identifier, v.properties AS vertex_properties, e.object_identifier, e.edge_type, e.properties AS edge_properties
FROM pv v JOIN pe e ON e.subject_identifier = v.identifier AND e.subject_type = v.type
