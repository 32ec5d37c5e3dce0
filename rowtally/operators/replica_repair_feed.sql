WITH m AS ({manifest_build}),
pairs AS (
    SELECT target_system AS tdb, target_table AS ttbl, any_value(source_system) AS ssys, any_value(table_name) AS stbl,
           max(dsn_value) AS dv
    FROM (SELECT DISTINCT target_system, target_table, source_system, table_name, dsn_value FROM m WHERE problem IS NULL)
    GROUP BY ALL HAVING count(*) = 1
),
cur AS (
    SELECT p.tdb, p.ttbl, r.*
    FROM pairs p JOIN replica_rows r ON r.target_db = p.tdb AND r.target_table = p.ttbl AND (p.dv IS NULL OR r.dsn = p.dv)
    QUALIFY row_number() OVER (PARTITION BY p.tdb, p.ttbl, r.row_id ORDER BY r.change_seq DESC) = 1
),
src AS (
    SELECT p.tdb, p.ttbl, p.dv, s.* FROM pairs p JOIN source_rows s ON s.source_schema = p.ssys AND s.table_name = p.stbl
),
j AS (
    SELECT coalesce(s.tdb, c.tdb) AS target_db, coalesce(s.ttbl, c.ttbl) AS target_table,
           coalesce(s.row_id, c.row_id) AS row_id, s.row_id IS NOT NULL AS in_source,
           c.row_id IS NOT NULL AND c.op IS DISTINCT FROM 'D' AS live,
           CASE WHEN c.row_id IS NULL THEN s.dv ELSE c.dsn END AS dsn,
           date_trunc('millisecond', s.created_at) IS DISTINCT FROM date_trunc('millisecond', c.created_at)
           OR date_trunc('millisecond', s.updated_at) IS DISTINCT FROM date_trunc('millisecond', c.updated_at)
           OR s.change_key IS DISTINCT FROM c.change_key OR s.status IS DISTINCT FROM c.status
           OR s.amount IS DISTINCT FROM c.amount OR s.payload IS DISTINCT FROM c.payload AS changed,
           s.created_at AS s1, s.updated_at AS s2, s.change_key AS s3, s.status AS s4, s.amount AS s5, s.payload AS s6,
           c.created_at AS c1, c.updated_at AS c2, c.change_key AS c3, c.status AS c4, c.amount AS c5, c.payload AS c6
    FROM src s FULL JOIN cur c ON s.tdb = c.tdb AND s.ttbl = c.ttbl AND s.row_id = c.row_id
)
SELECT target_db, target_table, row_id,
       CASE WHEN NOT in_source THEN 'D' WHEN NOT live THEN 'I' ELSE 'U' END AS op, dsn,
       CASE WHEN in_source THEN s1 ELSE c1 END AS created_at, CASE WHEN in_source THEN s2 ELSE c2 END AS updated_at,
       CASE WHEN in_source THEN s3 ELSE c3 END AS change_key, CASE WHEN in_source THEN s4 ELSE c4 END AS status,
       CASE WHEN in_source THEN s5 ELSE c5 END AS amount, CASE WHEN in_source THEN s6 ELSE c6 END AS payload
FROM j WHERE CASE WHEN in_source THEN NOT live OR changed ELSE live END
