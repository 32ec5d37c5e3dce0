WITH dist AS (SELECT DISTINCT * FROM recon_audit),
tv AS (
    SELECT *, source_count - target_count AS true_diff,
           CASE WHEN source_count - target_count = 0 THEN 'PASSED' ELSE 'FAILED' END AS true_status,
           CASE WHEN source_count IS NULL OR target_count IS NULL THEN 'ERROR' ELSE 'SUCCESS' END AS true_run_status
    FROM dist
)
SELECT recon_id, source_table, job_start, diff_count, true_diff, recon_status, true_status, run_status, true_run_status
FROM tv WHERE diff_count IS DISTINCT FROM true_diff OR recon_status IS DISTINCT FROM true_status OR run_status IS DISTINCT FROM true_run_status
