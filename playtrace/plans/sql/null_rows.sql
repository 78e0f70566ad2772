-- Rows whose level group is missing.
SELECT * FROM game_log WHERE level_group IS NULL
