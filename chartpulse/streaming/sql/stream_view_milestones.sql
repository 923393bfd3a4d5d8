WITH readings AS (
    SELECT id, arrived_at, view_count, row_number() OVER w AS n, first(view_count) OVER w AS first_views
    FROM ({{scored_messages}})
    WHERE id IS NOT NULL AND view_count > 0
    WINDOW w AS (PARTITION BY id ORDER BY arrived_at, topic_partition, msg_offset)
)
SELECT id, milestone, arrived_at AS reached_at, view_count
FROM readings JOIN (SELECT pow(10, unnest(range(5, 10)))::BIGINT AS milestone)
    ON first_views < milestone AND view_count >= milestone
QUALIFY row_number() OVER (PARTITION BY id, milestone ORDER BY n) = 1
