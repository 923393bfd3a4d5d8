SELECT row_number() OVER (ORDER BY view_count DESC, snapshot_id) AS place, fecha, title AS titulo,
    platform AS plataforma, view_count AS vistas, like_count AS likes, comment_count AS comentarios
FROM ({{dated_history}})
WHERE fecha BETWEEN DATE '2025-03-10' AND DATE '2025-03-20'
    AND (platform IN ('youtube', 'klipvane') OR platform IS NULL)
