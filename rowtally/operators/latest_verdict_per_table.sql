WITH dist AS (SELECT DISTINCT * FROM recon_audit),
tv AS (
    SELECT *, source_count - target_count AS true_diff,
           CASE WHEN source_count - target_count = 0 THEN 'PASSED' ELSE 'FAILED' END AS true_status,
           CASE WHEN source_count IS NULL OR target_count IS NULL THEN 'ERROR' ELSE 'SUCCESS' END AS true_run_status
    FROM dist
)
SELECT source_schema, source_table, last_upd_value, recon_start, source_count, target_count, true_status FROM (
    SELECT *, row_number() OVER (PARTITION BY source_schema, source_table
                                 ORDER BY last_upd_value DESC NULLS LAST, recon_start DESC NULLS LAST, recon_id DESC NULLS LAST, source_count DESC NULLS LAST, target_count DESC NULLS LAST) AS rn
    FROM tv) WHERE rn = 1
