WITH m AS (SELECT * FROM ({manifest_build}) WHERE problem IS NULL AND audit_col IS NOT NULL),
src AS (
    SELECT m.task_name, m.table_name, m.target_system, m.target_table, m.dsn_value, s.row_id,
           coalesce(CAST(CASE lower(m.audit_col) WHEN 'updated_at' THEN s.updated_at WHEN 'created_at' THEN s.created_at END AS DATE),
                    CAST(try_strptime(CAST(CASE lower(m.audit_col) WHEN 'change_key' THEN s.change_key WHEN 'row_id' THEN s.row_id END
                                           AS VARCHAR), '%Y%m%d') AS DATE)) AS day
    FROM m JOIN source_rows s ON s.source_schema = m.source_system AND s.table_name = m.table_name
),
landed AS (
    SELECT m.task_name, m.table_name, r.row_id, min(r.landed_at) AS landed_at
    FROM m JOIN replica_rows r ON r.target_db = m.target_system AND r.target_table = m.target_table
                               AND (m.dsn_value IS NULL OR r.dsn = m.dsn_value)
    GROUP BY ALL
),
days AS (
    SELECT s.task_name, s.table_name, s.day, count(*) AS source_n, count(*) FILTER (l.landed_at IS NULL) AS missing_n,
           max(l.landed_at) AS day_landed_at
    FROM src s LEFT JOIN landed l USING (task_name, table_name, row_id) WHERE s.day IS NOT NULL
    GROUP BY ALL
)
SELECT *, max(day_landed_at) OVER (PARTITION BY task_name, table_name ORDER BY day) AS settled_at FROM days
