WITH dist AS (SELECT DISTINCT * FROM recon_audit)
SELECT recon_id, recon_start, stamp, expected,
       coalesce(regexp_full_match(stamp, '[0-9]{14}') AND substr(stamp, 1, 4) <> substr(expected, 1, 4)
                AND substr(stamp, 5) = substr(expected, 5), FALSE) AS wrong_year
FROM (SELECT *, right(recon_id, 14) AS stamp, strftime(recon_start, '%Y%m%d%H%M%S') AS expected FROM dist)
WHERE stamp IS DISTINCT FROM expected
