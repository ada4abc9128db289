-- Spells by the difference of two row numbers, then numbered by their first game.
WITH l AS (SELECT DISTINCT d.game_id, d.player_id, d.team_id, g.game_date_est AS day
           FROM game_details d JOIN games g ON g.game_id = d.game_id),
n AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY day, game_id) AS i,
             row_number() OVER (PARTITION BY player_id, team_id ORDER BY day, game_id) AS j FROM l),
s AS (SELECT player_id, team_id, MIN(i) AS first, MIN(day) AS start_date, MAX(day) AS end_date, COUNT(*) AS games
      FROM n GROUP BY player_id, team_id, i - j)
SELECT player_id, CAST(row_number() OVER w AS INT) AS spell, team_id,
       (SELECT MAX(abbreviation) FROM teams t WHERE t.team_id = s.team_id) AS team_abbreviation,
       start_date, end_date, games, first = MAX(first) OVER (PARTITION BY player_id) AS is_current
FROM s WINDOW w AS (PARTITION BY player_id ORDER BY first)
