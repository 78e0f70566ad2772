-- Checkpoint, notebook and observation clicks.
SELECT * FROM game_log WHERE event_name IN ('checkpoint', 'notebook_click', 'observation_click')
