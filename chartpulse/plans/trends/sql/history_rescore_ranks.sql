SELECT *, rank() OVER (ORDER BY old_score DESC) AS old_rank,
    rank() OVER (ORDER BY new_score DESC) AS new_rank, old_rank - new_rank AS places_gained
FROM (
    SELECT id, score AS old_score,
        view_count + 20 * like_count + 50 * comment_count - 20 * dislike_count + 100 AS new_score
    FROM ({{scored_snapshots}})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC, snapshot_id DESC) = 1
)
