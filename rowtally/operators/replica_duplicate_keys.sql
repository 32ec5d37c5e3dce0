SELECT target_db, target_table, row_id, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM replica_rows d
                   WHERE d.target_db = g.target_db AND d.target_table = g.target_table AND d.row_id = g.row_id)) AS exact_repeats,
       count(DISTINCT landed_at) AS distinct_landings, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM replica_rows g GROUP BY target_db, target_table, row_id HAVING count(*) > 1
