WITH dated AS ({{dated_history}}), periods AS (
    SELECT period_name, (SELECT max(fecha) FROM dated) - reach AS from_date
    FROM (VALUES ('day', 0), ('week', 7), ('month', 30)) AS named(period_name, reach)
)
SELECT period_name, from_date, snapshot_id, view_count, substr(title, 1, 30) || '...' AS title_label,
    format('{:,} vistas', view_count) AS views_label
FROM periods JOIN dated ON fecha >= from_date
QUALIFY row_number() OVER (PARTITION BY period_name ORDER BY view_count DESC, snapshot_id) = 1
