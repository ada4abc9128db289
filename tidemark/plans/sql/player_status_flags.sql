-- Case-sensitive marker search in the comment of each distinct line.
SELECT DISTINCT game_id, player_id, comment,
       COALESCE(contains(comment, 'DNP'), false) AS did_not_play,
       COALESCE(contains(comment, 'DND'), false) AS did_not_dress,
       COALESCE(contains(comment, 'NWT'), false) AS not_with_team
FROM game_details
