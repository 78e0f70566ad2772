-- Once every row has arrived, the streamed features equal the batch feature table.
SELECT * FROM /*include:build_session_features*/
