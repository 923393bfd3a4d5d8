SELECT title, coalesce(streamed.score, saved.score) AS score, window_start
FROM ({{streamed_board}}) streamed FULL JOIN board_entries saved USING (title)
