SELECT title, count(*) AS history_rows, sum(m.score)::BIGINT AS total_score, b.score AS board_score
FROM ({{scored_messages}}) m LEFT JOIN ({{streamed_board}}) b USING (title)
GROUP BY ALL
