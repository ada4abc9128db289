-- Home and away results of distinct decided games, per team and season.
WITH g AS (SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL),
sides AS (
    SELECT home_team_id AS team_id, season, home_team_wins = 1 AS won, true AS home FROM g
    UNION ALL
    SELECT visitor_team_id, season, home_team_wins <> 1, false FROM g
)
SELECT team_id, season, CAST(COUNT(*) AS BIGINT) AS games,
       CAST(COUNT(*) FILTER (WHERE won) AS BIGINT) AS wins,
       CAST(COUNT(*) FILTER (WHERE NOT won) AS BIGINT) AS losses,
       CAST(COUNT(*) FILTER (WHERE won AND home) AS BIGINT) AS home_wins,
       CAST(COUNT(*) FILTER (WHERE won) AS DOUBLE) / COUNT(*) AS win_pct
FROM sides GROUP BY team_id, season
