WITH fixed AS (
    SELECT * REPLACE (
        CASE WHEN length(recon_id) >= 14 AND right(recon_id, 10) = strftime(recon_start, '%m%d%H%M%S')
             THEN left(recon_id, length(recon_id) - 14) || strftime(recon_start, '%Y%m%d%H%M%S') ELSE recon_id END AS recon_id,
        CASE WHEN length(batch_id) >= 14 AND right(batch_id, 10) = strftime(recon_start, '%m%d%H%M%S')
             THEN left(batch_id, length(batch_id) - 14) || strftime(recon_start, '%Y%m%d%H%M%S') ELSE batch_id END AS batch_id,
        source_count - target_count AS diff_count,
        CASE WHEN source_count = target_count THEN 'PASSED' ELSE 'FAILED' END AS recon_status,
        CASE WHEN source_count IS NULL OR target_count IS NULL THEN 'ERROR' ELSE 'SUCCESS' END AS run_status,
        nullif(note, 'NULL') AS note)
    FROM recon_audit
),
sound AS (SELECT DISTINCT * FROM fixed WHERE batch_id = recon_id)
SELECT recon_id, batch_id, lake_db, source_schema, source_table, target_db, target_table, job_start, recon_start,
       check_type, source_count, target_count, diff_count, recorded_at, note, file_kind, reject_count, rows_read,
       rows_written, run_status, audit_col, audit_col_type, last_upd_value, recon_status
FROM sound
QUALIFY count(*) OVER (PARTITION BY recon_id) = 1
