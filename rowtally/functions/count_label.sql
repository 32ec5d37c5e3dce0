WITH cl AS (
    SELECT task_name, file_name, line_no, line, regexp_replace(line, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS txt
    FROM recon_config_lines
),
content AS (
    SELECT * FROM cl WHERE txt <> '' AND NOT starts_with(txt, '#')
),
lists AS (
    SELECT task_name, txt AS table_name, CAST(min(line_no) AS INTEGER) AS list_position
    FROM content WHERE file_name = 'tables.txt'
    GROUP BY task_name, txt
),
kv AS (
    SELECT task_name, file_name, line_no,
           regexp_replace(CASE WHEN strpos(txt, '=') > 0 THEN substr(txt, 1, strpos(txt, '=') - 1) ELSE txt END, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS key,
           regexp_replace(CASE WHEN strpos(txt, '=') > 0 THEN substr(txt, strpos(txt, '=') + 1) ELSE '' END, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS value
    FROM content
    WHERE file_name LIKE '%.properties' OR file_name LIKE '%.conn'
),
lk AS (
    SELECT task_name, file_name, key, arg_max(value, line_no) AS value, CAST(max(line_no) AS INTEGER) AS line_no
    FROM kv GROUP BY task_name, file_name, key
),
prof AS (
    SELECT s.task_name,
           upper(max(CASE WHEN lk.file_name = 'source.conn' AND lk.key = 'DB_TYPE' THEN lk.value END)) AS source_engine,
           upper(max(CASE WHEN lk.file_name = 'source.conn' AND lk.key = 'TARGET' THEN lk.value END)) AS target_kind,
           max(CASE WHEN lk.file_name = 'source.conn' AND lk.key = 'SCHEMA_NAME' THEN lk.value END) AS source_schema,
           max(CASE WHEN lk.file_name = 'source.conn' AND lk.key = 'DB_NAME' THEN lk.value END) AS lake_db,
           coalesce(max(CASE WHEN lk.file_name = 'source.conn' AND lk.key = 'DB_NAME_ATT' THEN lk.value END) <> '', FALSE) AS att,
           max(CASE WHEN lk.file_name = 'source.conn' AND lk.key = 'AUDIT_COL_TYPE' THEN lk.value END) AS audit_col_type,
           max(CASE WHEN lk.file_name = 'target.conn' AND lk.key = 'SCHEMA_NAME' THEN lk.value END) AS target_schema,
           nullif(max(CASE WHEN lk.file_name = 'target.conn' AND lk.key = 'TBL_NM_PREFIX' THEN lk.value END), '') AS prefix,
           nullif(max(CASE WHEN lk.file_name = 'target.conn' AND lk.key = 'TBL_NM_SUFFIX' THEN lk.value END), '') AS suffix,
           nullif(max(CASE WHEN lk.file_name = 'target.conn' AND lk.key = 'DELETE_COLUMN_NAME' THEN lk.value END), '') AS delete_col,
           CASE WHEN max(CASE WHEN lk.file_name = 'target.conn' AND lk.key = 'ENABLE_DSN' THEN lk.value END) = 'Y'
                THEN max(CASE WHEN lk.file_name = 'target.conn' AND lk.key = 'DSN_CONDITION' THEN lk.value END) END AS dsn_value
    FROM (SELECT DISTINCT task_name FROM recon_config_lines WHERE file_name = 'source.conn') s
    LEFT JOIN lk ON lk.task_name = s.task_name
    GROUP BY s.task_name
),
acols AS (
    SELECT l.task_name, l.table_name, nullif(a.value, '') AS audit_col
    FROM lists l
    LEFT JOIN lk a ON a.task_name = l.task_name AND a.file_name = 'audit_cols.properties' AND a.key = l.table_name
),
routing0 AS (
    SELECT l.task_name, l.table_name,
           CASE WHEN p.target_kind IN ('HIVE', 'ORACLE', 'SQLSERVER', 'AZURE_SQLDB') THEN p.target_kind
                ELSE upper(nullif(e.value, '')) END AS r0
    FROM lists l
    LEFT JOIN prof p ON p.task_name = l.task_name
    LEFT JOIN lk e ON e.task_name = l.task_name AND e.file_name = 'target_engines.properties' AND e.key = l.table_name
),
routing AS (
    SELECT task_name, table_name, CASE WHEN r0 = 'AZURE_SQLDB' THEN 'SQLSERVER' ELSE r0 END AS route,
           CASE WHEN r0 IN ('ORACLE', 'SQLSERVER', 'AZURE_SQLDB') THEN 'database' WHEN r0 = 'HIVE' THEN 'lake' END AS replica_kind
    FROM routing0
),
affix AS (
    SELECT r.task_name, r.table_name,
           CASE WHEN p.prefix IS NOT NULL AND p.prefix <> '' THEN p.prefix || r.table_name
                WHEN p.suffix IS NOT NULL AND p.suffix <> '' THEN r.table_name || p.suffix
                ELSE r.table_name END AS affixed_name
    FROM routing r LEFT JOIN prof p ON p.task_name = r.task_name
    WHERE r.replica_kind = 'database'
),
names AS (
    SELECT r.task_name, r.table_name,
           coalesce(nullif(x.value, ''), CASE WHEN r.replica_kind = 'database' THEN f.affixed_name END, r.table_name) AS target_table,
           nullif(x.value, '') IS NOT NULL AS explicit_used
    FROM routing r
    LEFT JOIN lk x ON x.task_name = r.task_name AND x.file_name = 'target_tables.properties' AND x.key = r.table_name
    LEFT JOIN affix f ON f.task_name = r.task_name AND f.table_name = r.table_name
),
m0 AS (
    SELECT l.task_name, l.table_name, p.source_schema AS source_system, p.source_engine,
           CASE WHEN p.source_engine = 'AS400DB2' THEN 'key' WHEN p.source_engine = 'TERADATA' THEN 'date' ELSE 'exact' END AS grain,
           a.audit_col, r.replica_kind,
           CASE WHEN r.replica_kind = 'database' THEN p.target_schema
                ELSE p.lake_db || CASE WHEN p.att THEN '_RAW_ATT' ELSE '_RAW' END END AS target_system,
           n.target_table,
           CASE WHEN r.replica_kind = 'database' THEN p.delete_col END AS delete_col,
           CASE WHEN r.replica_kind = 'database' THEN p.dsn_value END AS dsn_value,
           p.lake_db, p.audit_col_type
    FROM lists l
    LEFT JOIN prof p ON p.task_name = l.task_name
    LEFT JOIN routing r ON r.task_name = l.task_name AND r.table_name = l.table_name
    LEFT JOIN names n ON n.task_name = l.task_name AND n.table_name = l.table_name
    LEFT JOIN acols a ON a.task_name = l.task_name AND a.table_name = l.table_name
),
rel AS (
    SELECT side, system_name, table_name, list_transform(any_value(column_names), lambda c: lower(c)) AS cols
    FROM relation_catalog GROUP BY side, system_name, table_name
),
m AS (
    SELECT m0.*,
           CASE WHEN m0.replica_kind IS NULL THEN 'no_route'
                WHEN s.cols IS NULL THEN 'no_source'
                WHEN t.cols IS NULL THEN 'no_replica'
                WHEN m0.audit_col IS NOT NULL AND NOT (list_contains(s.cols, lower(m0.audit_col))
                                                       AND list_contains(t.cols, lower(m0.audit_col))) THEN 'no_audit_column'
           END AS problem,
           t.cols IS NOT NULL AS has_replica_relation,
           m0.audit_col IS NULL OR coalesce(list_contains(t.cols, lower(m0.audit_col)), FALSE) AS replica_has_audit
    FROM m0
    LEFT JOIN rel s ON s.side = 'source' AND s.system_name = m0.source_system AND s.table_name = m0.table_name
    LEFT JOIN rel t ON t.side = 'replica' AND t.system_name = m0.target_system AND t.table_name = m0.target_table
),
cur AS (
    SELECT task_name, max(version) AS version, arg_max(last_upd_value, version) AS w,
           arg_max(recon_datetime, version) AS recon_datetime, arg_max(source_db_type, version) AS source_db_type,
           arg_max(coalesce(recon_frequency_in_mins, 240), version) AS frequency_minutes
    FROM recon_control GROUP BY task_name
),
sc0 AS (
    SELECT m.*, CAST(NULL AS TIMESTAMP) AS lo, cur.w AS hi, cur.w AS cutoff
    FROM m JOIN cur ON cur.task_name = m.task_name
),
srcn AS (
    SELECT sc.task_name, sc.table_name, count(*) AS n
    FROM sc0 sc JOIN source_rows r ON r.source_schema = sc.source_system AND r.table_name = sc.table_name
    WHERE coalesce(CASE WHEN sc.audit_col IS NULL THEN TRUE
              WHEN (CASE lower(sc.audit_col) WHEN 'updated_at' THEN r.updated_at WHEN 'created_at' THEN r.created_at END) IS NOT NULL THEN
                   CASE WHEN sc.grain = 'exact' THEN (sc.lo IS NULL OR (CASE lower(sc.audit_col) WHEN 'updated_at' THEN r.updated_at WHEN 'created_at' THEN r.created_at END) >= sc.lo) AND (CASE lower(sc.audit_col) WHEN 'updated_at' THEN r.updated_at WHEN 'created_at' THEN r.created_at END) <= sc.hi
                        ELSE (sc.lo IS NULL OR CAST((CASE lower(sc.audit_col) WHEN 'updated_at' THEN r.updated_at WHEN 'created_at' THEN r.created_at END) AS DATE) >= CAST(sc.lo AS DATE)) AND CAST((CASE lower(sc.audit_col) WHEN 'updated_at' THEN r.updated_at WHEN 'created_at' THEN r.created_at END) AS DATE) <= CAST(sc.hi AS DATE) END
              WHEN (CASE lower(sc.audit_col) WHEN 'change_key' THEN r.change_key WHEN 'row_id' THEN r.row_id END) IS NOT NULL THEN
                   (sc.lo IS NULL OR (CASE lower(sc.audit_col) WHEN 'change_key' THEN r.change_key WHEN 'row_id' THEN r.row_id END) >= CAST(strftime(sc.lo, '%Y%m%d') AS BIGINT)) AND (CASE lower(sc.audit_col) WHEN 'change_key' THEN r.change_key WHEN 'row_id' THEN r.row_id END) <= CAST(strftime(sc.hi, '%Y%m%d') AS BIGINT)
         END, FALSE)
    GROUP BY sc.task_name, sc.table_name
),
repn AS (
    SELECT sc.task_name, sc.table_name, count(*) AS n
    FROM sc0 sc JOIN replica_rows r ON r.target_db = sc.target_system AND r.target_table = sc.target_table
    WHERE coalesce(CASE WHEN sc.audit_col IS NULL THEN TRUE
              WHEN (CASE lower(sc.audit_col) WHEN 'updated_at' THEN r.updated_at WHEN 'created_at' THEN r.created_at END) IS NOT NULL THEN
                   CASE WHEN sc.grain = 'exact' THEN (sc.lo IS NULL OR (CASE lower(sc.audit_col) WHEN 'updated_at' THEN r.updated_at WHEN 'created_at' THEN r.created_at END) >= sc.lo) AND (CASE lower(sc.audit_col) WHEN 'updated_at' THEN r.updated_at WHEN 'created_at' THEN r.created_at END) <= sc.hi
                        ELSE (sc.lo IS NULL OR CAST((CASE lower(sc.audit_col) WHEN 'updated_at' THEN r.updated_at WHEN 'created_at' THEN r.created_at END) AS DATE) >= CAST(sc.lo AS DATE)) AND CAST((CASE lower(sc.audit_col) WHEN 'updated_at' THEN r.updated_at WHEN 'created_at' THEN r.created_at END) AS DATE) <= CAST(sc.hi AS DATE) END
              WHEN (CASE lower(sc.audit_col) WHEN 'change_key' THEN r.change_key WHEN 'row_id' THEN r.row_id END) IS NOT NULL THEN
                   (sc.lo IS NULL OR (CASE lower(sc.audit_col) WHEN 'change_key' THEN r.change_key WHEN 'row_id' THEN r.row_id END) >= CAST(strftime(sc.lo, '%Y%m%d') AS BIGINT)) AND (CASE lower(sc.audit_col) WHEN 'change_key' THEN r.change_key WHEN 'row_id' THEN r.row_id END) <= CAST(strftime(sc.hi, '%Y%m%d') AS BIGINT)
         END, FALSE) AND (coalesce(sc.replica_kind <> 'database', FALSE)
          OR ((sc.dsn_value IS NULL OR r.dsn = sc.dsn_value)
              AND (sc.delete_col IS NULL OR coalesce((CASE lower(sc.delete_col) WHEN 'op' THEN r.op WHEN 'dsn' THEN r.dsn WHEN 'status' THEN r.status END) <> 'D', FALSE))))
    GROUP BY sc.task_name, sc.table_name
),
pairs AS (
    SELECT sc.*,
           CASE WHEN sc.problem IS NULL OR sc.problem NOT IN ('no_source', 'no_audit_column', 'no_route') THEN coalesce(s.n, 0) END AS source_count,
           CASE WHEN sc.problem IS NULL OR sc.problem NOT IN ('no_replica', 'no_audit_column', 'no_route') THEN coalesce(t.n, 0) END AS target_count
    FROM sc0 sc
    LEFT JOIN srcn s ON s.task_name = sc.task_name AND s.table_name = sc.table_name
    LEFT JOIN repn t ON t.task_name = sc.task_name AND t.table_name = sc.table_name
),
verdicts AS (
    SELECT *, source_count - target_count AS diff_count,
           CASE WHEN source_count - target_count = 0 THEN 'PASSED' ELSE 'FAILED' END AS recon_status,
           CASE WHEN source_count IS NULL OR target_count IS NULL THEN 'ERROR' ELSE 'SUCCESS' END AS run_status
    FROM pairs
)
SELECT task_name, table_name,
       CASE WHEN source_count IS NOT NULL THEN table_name || '=' || CAST(source_count AS VARCHAR) END AS label,
       CASE WHEN source_count IS NOT NULL THEN table_name END AS decoded_table,
       source_count AS decoded_count
FROM pairs
