-- Copies share every column, so distinct lines are the deduplicated lines.
SELECT DISTINCT * FROM game_details
