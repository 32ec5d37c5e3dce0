WITH dist AS (SELECT DISTINCT * FROM recon_audit),
tv AS (
    SELECT *, source_count - target_count AS true_diff,
           CASE WHEN source_count - target_count = 0 THEN 'PASSED' ELSE 'FAILED' END AS true_status,
           CASE WHEN source_count IS NULL OR target_count IS NULL THEN 'ERROR' ELSE 'SUCCESS' END AS true_run_status
    FROM dist
)
SELECT source_schema, CAST(job_start AS DATE) AS day, count(DISTINCT job_start) AS runs, count(*) AS checks,
       count(*) FILTER (WHERE true_status = 'FAILED') AS failed,
       count(*) FILTER (WHERE source_count IS NULL OR target_count IS NULL) AS errored,
       CAST(count(*) FILTER (WHERE true_status = 'FAILED') AS DOUBLE) / count(*) AS fail_share
FROM tv GROUP BY ALL
