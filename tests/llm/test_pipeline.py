import random

import corpus_pipeline


def test_rows_without_an_id_are_deduplicated_and_decontaminated(spark, tmp_path):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ale", "on", "ire", "ust")]
    item, copied, *others = (" ".join(rng.choices(words, k=40)) for _ in range(5))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{others[0]} {item}"), (1, copied), (None, copied), (None, copied), (None, others[1]), (2, others[2]), (2, others[2]),
            (2, others[0]), (3, ""), (3, ""), (4, None), (None, ""), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = corpus_pipeline.near_duplicate_filter(spark, docs, str(tmp_path))
    clean = corpus_pipeline.decontamination(spark, kept, str(tmp_path)).collect()
    wanted = [(1, copied), (None, others[1]), (2, others[2]), (2, others[0]), (3, ""), (4, None), (None, ""), (None, "")]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in clean))) == sorted(map(repr, wanted))
