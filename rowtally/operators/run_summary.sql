WITH dist AS (SELECT DISTINCT * FROM recon_audit)
SELECT lake_db, source_schema, job_start, count(DISTINCT source_table) AS tables_checked,
       count(DISTINCT source_table) FILTER (WHERE recon_status = 'PASSED') AS passed,
       count(DISTINCT source_table) FILTER (WHERE recon_status = 'FAILED') AS failed,
       count(DISTINCT source_table) FILTER (WHERE source_count IS NULL OR target_count IS NULL) AS errored,
       min(recon_start) AS first_start, max(recon_start) AS last_start
FROM dist GROUP BY lake_db, source_schema, job_start
