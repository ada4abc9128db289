-- The vertex table: games, players and teams.
SELECT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type,
       CAST(json_object('pts_home', pts_home, 'pts_away', pts_away,
                        'winning_team', CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END) AS VARCHAR) AS properties
FROM (SELECT DISTINCT * FROM games)
UNION ALL
SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type,
       CAST(json_object('player_name', MAX(player_name), 'number_of_games', COUNT(*), 'total_points', SUM(pts),
                        'teams', list(DISTINCT team_id ORDER BY team_id)) AS VARCHAR) AS properties
FROM game_details GROUP BY player_id
UNION ALL
SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       CAST(json_object('abbreviation', abbreviation, 'nickname', nickname, 'city', city, 'arena', arena,
                        'year_founded', yearfounded) AS VARCHAR) AS properties
FROM (SELECT DISTINCT * FROM teams)
