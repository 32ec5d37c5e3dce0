SELECT target_db, target_table, dsn, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY target_db, target_table) AS share
FROM replica_rows GROUP BY target_db, target_table, dsn
