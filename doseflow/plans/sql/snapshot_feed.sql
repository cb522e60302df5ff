-- with snapshot_scan
-- The feed that the snapshot files give.
SELECT row_number() OVER (ORDER BY file_id, pos) AS ord, NULL::TIMESTAMP AS received_at, *
FROM snapshot_scan
