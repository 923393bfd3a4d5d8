SELECT row_number() OVER (ORDER BY score DESC, title DESC)::INTEGER AS place, title, score
FROM board_entries
QUALIFY place <= 10
