WITH given AS (SELECT * FROM replica_rows),
before AS ({count_verdict}),
after AS (
    WITH replica_rows AS (
        SELECT * FROM (
            SELECT * FROM given
            QUALIFY row_number() OVER (PARTITION BY target_db, target_table, dsn, row_id ORDER BY change_seq DESC) = 1)
        WHERE op IS DISTINCT FROM 'D'
    )
    SELECT * FROM ({count_verdict})
)
SELECT b.task_name, b.table_name, b.source_count, b.target_count AS count_before, a.target_count AS count_after,
       b.recon_status AS status_before, a.recon_status AS status_after
FROM before b JOIN after a USING (task_name, table_name)
