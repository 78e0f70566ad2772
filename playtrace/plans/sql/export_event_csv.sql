SELECT * FROM game_log
