WITH sc AS (
    SELECT m.*, c.w FROM ({manifest_build}) m
    JOIN (SELECT task_name, arg_max(last_upd_value, version) AS w FROM recon_control GROUP BY task_name) c USING (task_name)
    WHERE m.problem IS NULL
),
vals AS (
    SELECT sc.*, s.row_id AS id, TRUE AS is_source, TRUE AS passes,
           CASE lower(audit_col) WHEN 'updated_at' THEN s.updated_at WHEN 'created_at' THEN s.created_at END AS tv,
           CASE lower(audit_col) WHEN 'change_key' THEN s.change_key WHEN 'row_id' THEN s.row_id END AS kv
    FROM sc JOIN source_rows s ON s.source_schema = sc.source_system AND s.table_name = sc.table_name
    UNION ALL
    SELECT sc.*, r.row_id, FALSE,
           coalesce(replica_kind <> 'database', FALSE)
           OR ((dsn_value IS NULL OR coalesce(r.dsn = dsn_value, FALSE))
               AND (delete_col IS NULL
                    OR coalesce((CASE lower(delete_col) WHEN 'op' THEN r.op WHEN 'dsn' THEN r.dsn WHEN 'status' THEN r.status END) <> 'D', FALSE))),
           CASE lower(audit_col) WHEN 'updated_at' THEN r.updated_at WHEN 'created_at' THEN r.created_at END,
           CASE lower(audit_col) WHEN 'change_key' THEN r.change_key WHEN 'row_id' THEN r.row_id END
    FROM sc JOIN replica_rows r ON r.target_db = sc.target_system AND r.target_table = sc.target_table
),
timed AS (
    SELECT *, coalesce(CASE WHEN audit_col IS NULL THEN TRUE
                            WHEN tv IS NOT NULL AND grain = 'exact' THEN tv <= w
                            WHEN tv IS NOT NULL THEN CAST(tv AS DATE) <= CAST(w AS DATE)
                            ELSE kv <= CAST(strftime(w, '%Y%m%d') AS BIGINT) END, FALSE) AS in_time
    FROM vals
),
ids AS (
    SELECT task_name, table_name, id, bool_or(is_source) AS s, bool_or(is_source AND in_time) AS s_in,
           bool_or(NOT is_source) AS r, bool_or(NOT is_source AND in_time) AS r_time,
           count(*) FILTER (NOT is_source AND in_time AND passes) AS r_in
    FROM timed GROUP BY ALL
),
causes AS (
    SELECT task_name, table_name,
           count(*) FILTER (s_in AND r_in = 0 AND NOT r) AS never_delivered,
           count(*) FILTER (s_in AND r_in = 0 AND r_time) AS filtered_out,
           count(*) FILTER (s_in AND r_in = 0 AND r AND NOT r_time) AS replica_out_of_time,
           count(*) FILTER (NOT s_in AND r_in > 0 AND NOT s) AS not_in_source,
           count(*) FILTER (NOT s_in AND r_in > 0 AND s) AS source_out_of_time,
           CAST(coalesce(sum(r_in - 1) FILTER (r_in > 0), 0) AS BIGINT) AS repeats
    FROM ids GROUP BY ALL
)
SELECT v.task_name, v.table_name, v.diff_count, coalesce(never_delivered, 0) AS never_delivered,
       coalesce(filtered_out, 0) AS filtered_out, coalesce(replica_out_of_time, 0) AS replica_out_of_time,
       coalesce(not_in_source, 0) AS not_in_source, coalesce(source_out_of_time, 0) AS source_out_of_time,
       coalesce(repeats, 0) AS repeats
FROM ({count_verdict}) v LEFT JOIN causes USING (task_name, table_name)
WHERE v.diff_count IS NOT NULL
