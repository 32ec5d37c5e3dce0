WITH dist AS (SELECT DISTINCT * FROM recon_audit),
tv AS (
    SELECT *, source_count - target_count AS true_diff,
           CASE WHEN source_count - target_count = 0 THEN 'PASSED' ELSE 'FAILED' END AS true_status,
           CASE WHEN source_count IS NULL OR target_count IS NULL THEN 'ERROR' ELSE 'SUCCESS' END AS true_run_status
    FROM dist
),
o AS (
    SELECT *, row_number() OVER w AS pos,
           sum(CASE WHEN true_status = 'FAILED' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fails
    FROM tv WINDOW w AS (PARTITION BY source_schema, source_table ORDER BY last_upd_value NULLS LAST, recon_start NULLS LAST, recon_id NULLS LAST, source_count NULLS LAST, target_count NULLS LAST)
)
SELECT source_schema, source_table, (list(last_upd_value ORDER BY pos))[1] AS first_cutoff,
       (list(last_upd_value ORDER BY pos DESC))[1] AS last_cutoff,
       count(*) AS runs, max(abs(true_diff)) AS max_abs_diff
FROM o WHERE true_status = 'FAILED' GROUP BY source_schema, source_table, pos - fails HAVING count(*) >= 2
