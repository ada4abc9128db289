-- Points per game and team, looked up from both tables for every pair that occurs.
WITH g AS (SELECT DISTINCT * FROM games),
l AS (SELECT DISTINCT game_id, player_id, team_id, pts FROM game_details),
k AS (SELECT game_id, home_team_id AS team_id FROM g UNION SELECT game_id, visitor_team_id FROM g UNION SELECT game_id, team_id FROM l),
r AS (SELECT k.game_id, k.team_id, COUNT(l.player_id) AS lines, CAST(COALESCE(SUM(l.pts), 0) AS BIGINT) AS line_points
      FROM k LEFT JOIN l ON l.game_id = k.game_id AND l.team_id = k.team_id GROUP BY k.game_id, k.team_id),
p AS (SELECT r.*, g.game_id IS NOT NULL AS known, r.team_id IN (g.home_team_id, g.visitor_team_id) AS side,
             CASE r.team_id WHEN g.home_team_id THEN g.pts_home WHEN g.visitor_team_id THEN g.pts_away END AS game_points
      FROM r LEFT JOIN g ON g.game_id = r.game_id)
SELECT game_id, team_id, lines, line_points, game_points,
       CASE WHEN NOT known THEN 'unknown_game' WHEN NOT side THEN 'unknown_team' WHEN game_points IS NULL THEN 'no_score'
            WHEN lines = 0 THEN 'no_lines' WHEN line_points <> game_points THEN 'points_differ' ELSE 'match' END AS status
FROM p
