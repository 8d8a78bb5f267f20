WITH RECURSIVE links AS (
    SELECT snapshot_date, participant_id, min(parent_id) AS parent
    FROM participants
    WHERE participant_id IS NOT NULL
    GROUP BY ALL
),
descents AS (
    SELECT snapshot_date, participant_id,
           CASE WHEN parent IS NULL THEN 'rooted' ELSE 'orphan' END AS status,
           [participant_id] AS way
    FROM links top
    WHERE NOT EXISTS (
        SELECT 1 FROM links WHERE snapshot_date = top.snapshot_date AND participant_id = top.parent
    )
    UNION ALL
    SELECT l.snapshot_date, l.participant_id, status, list_append(way, l.participant_id)
    FROM descents d
    JOIN links l ON l.snapshot_date = d.snapshot_date AND l.parent = d.participant_id
)
SELECT snapshot_date, participant_id, coalesce(status, 'cycle') AS status, path[1] AS root_id,
       (len(path) - 1)::INTEGER AS depth, path
FROM links
LEFT JOIN (SELECT *, CASE WHEN status = 'rooted' THEN way END AS path FROM descents)
    USING (snapshot_date, participant_id)
