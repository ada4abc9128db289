-- Minutes text of each distinct line split at its first colon.
SELECT game_id, player_id, min, CASE WHEN min IS NULL THEN NULL
            WHEN position(':' IN min) > 0 THEN
                CASE WHEN regexp_full_match(split_part(min, ':', 1), '[0-9]+')
                      AND regexp_full_match(substr(min, position(':' IN min) + 1), '[0-9]+')
                     THEN CAST(split_part(min, ':', 1) AS DOUBLE) + CAST(substr(min, position(':' IN min) + 1) AS DOUBLE) / 60 END
            WHEN regexp_full_match(min, '[0-9]+') THEN CAST(min AS DOUBLE) END AS minutes
FROM (SELECT DISTINCT game_id, player_id, min FROM game_details)
