"""Approximate answers stay within their stated error against exact brute-force values."""

from helpers import duck
from rowtally import commands


def test_distinct_key_estimates_within_five_percent(spark, odd):
    got = {(r.side, r.system, r.name): (r.rows, r.distinct_keys) for r in commands.approx_distinct_keys(spark, odd).collect()}
    con = duck(odd)
    exact = con.execute("""
        SELECT 'source', source_schema, table_name, count(*), count(DISTINCT row_id) FROM source_rows GROUP BY ALL
        UNION ALL
        SELECT 'replica', target_db, target_table, count(*), count(DISTINCT row_id) FROM replica_rows GROUP BY ALL
    """).fetchall()
    assert len(got) == len(exact)
    for side, system, name, rows, keys in exact:
        g_rows, g_keys = got[(side, system, name)]
        assert g_rows == rows
        assert abs(g_keys - keys) <= 0.05 * keys


def test_lag_percentiles_are_delays_near_the_exact_rank(spark, odd):
    got = {(r.target_db, r.target_table): r for r in commands.replica_lag_profile(spark, odd).collect()}
    con = duck(odd)
    delays = con.execute("""
        SELECT target_db, target_table, list(epoch_us(landed_at) - epoch_us(updated_at) ORDER BY 1) AS d
        FROM (SELECT * FROM replica_rows WHERE updated_at IS NOT NULL AND coalesce(op <> 'D', TRUE))
        GROUP BY ALL
    """).fetchall()
    assert len(got) == len(delays)
    for db, table, d in delays:
        d = sorted(x / 1e6 for x in d)
        r = got[(db, table)]
        assert r.rows == len(d)
        assert abs(r.max_delay - d[-1]) < 1e-6
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = q * len(d)
            ranks = [i for i, x in enumerate(d, start=1) if abs(x - v) < 1e-6]
            assert ranks, (db, table, q, v)
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(d)) + 1
