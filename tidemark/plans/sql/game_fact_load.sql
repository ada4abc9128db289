-- Distinct lines of known games with flags, home flag and parsed minutes.
WITH d AS (SELECT DISTINCT * FROM game_details),
g AS (SELECT DISTINCT game_id, game_date_est, season, home_team_id FROM games),
fact AS (
    SELECT g.game_date_est AS dim_game_date, g.season AS dim_season, d.team_id AS dim_team_id,
           d.player_id AS dim_player_id, d.player_name AS dim_player_name, d.start_position AS dim_start_position,
           COALESCE(contains(d.comment, 'DND'), false) AS dim_did_not_dress,
           COALESCE(contains(d.comment, 'DNP'), false) AS dim_did_not_play,
           COALESCE(contains(d.comment, 'NWT'), false) AS dim_not_with_team,
           d.team_id = g.home_team_id AS dim_is_playing_at_home,
           CASE WHEN min IS NULL THEN NULL
            WHEN position(':' IN min) > 0 THEN
                CASE WHEN regexp_full_match(split_part(min, ':', 1), '[0-9]+')
                      AND regexp_full_match(substr(min, position(':' IN min) + 1), '[0-9]+')
                     THEN CAST(split_part(min, ':', 1) AS DOUBLE) + CAST(substr(min, position(':' IN min) + 1) AS DOUBLE) / 60 END
            WHEN regexp_full_match(min, '[0-9]+') THEN CAST(min AS DOUBLE) END AS m_minutes,
           d.fgm AS m_fgm, d.fga AS m_fga, d.fg3m AS m_fg3m, d.fg3a AS m_fg3a, d.ftm AS m_ftm, d.fta AS m_fta,
           d.oreb AS m_oreb, d.dreb AS m_dreb, d.reb AS m_reb, d.ast AS m_ast, d.stl AS m_stl, d.blk AS m_block,
           d."to" AS m_turnovers, d.pf AS m_pf, d.pts AS m_pts, d.plus_minus AS m_plus_minus
    FROM d JOIN g USING (game_id)
)
SELECT * FROM fact
