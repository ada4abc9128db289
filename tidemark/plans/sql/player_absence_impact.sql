-- Each line with its team's margin, averaged apart for those who played and those who sat out.
WITH l AS (SELECT DISTINCT game_id, player_id, team_id, pts FROM game_details),
g AS (SELECT DISTINCT * FROM games WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL),
m AS (
    SELECT l.player_id, l.team_id, g.season, l.pts IS NOT NULL AS played,
           CASE WHEN l.team_id = g.home_team_id THEN g.pts_home - g.pts_away ELSE g.pts_away - g.pts_home END AS margin
    FROM l JOIN g ON l.game_id = g.game_id AND l.team_id IN (g.home_team_id, g.visitor_team_id)
)
SELECT player_id, team_id, season, COUNT(*) FILTER (WHERE played) AS games_played, COUNT(*) FILTER (WHERE NOT played) AS games_out,
       AVG((margin > 0)::INT) FILTER (WHERE played) AS win_rate_played, AVG((margin > 0)::INT) FILTER (WHERE NOT played) AS win_rate_out,
       AVG(margin) FILTER (WHERE played) AS margin_played, AVG(margin) FILTER (WHERE NOT played) AS margin_out,
       AVG(margin) FILTER (WHERE played) - AVG(margin) FILTER (WHERE NOT played) AS margin_change
FROM m GROUP BY player_id, team_id, season
