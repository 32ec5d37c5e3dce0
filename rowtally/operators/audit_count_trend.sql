WITH dist AS (SELECT DISTINCT * FROM recon_audit)
SELECT source_schema, source_table, last_upd_value, recon_start, source_count, prev_count,
       source_count - prev_count AS change, CASE WHEN prev_count IS NOT NULL THEN source_count - prev_count < 0 END AS dropped
FROM (SELECT *, lag(source_count) OVER (PARTITION BY source_schema, source_table ORDER BY last_upd_value NULLS LAST, recon_start NULLS LAST, source_count) AS prev_count
      FROM dist WHERE source_count IS NOT NULL)
