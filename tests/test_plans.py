"""Physical plans: filters reach the scan, only needed columns are read, no Python runs per row."""

from pyspark.sql import functions as F

from rowtally import commands
from rowtally.operators import counts as K

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_filter_is_pushed_and_pruned(spark, sf001):
    plan = plan_of(commands.cutoff_filter(spark, sf001))
    assert "LessThanOrEqual(updated_at" in plan
    assert "payload" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_date_and_second_grains_keep_the_bare_column(spark, sf001):
    for q in (commands.cutoff_filter_seconds, commands.cutoff_filter_date, commands.range_filter):
        plan = plan_of(q(spark, sf001))
        assert "PushedFilters: [IsNotNull(updated_at), " in plan


def test_single_task_count_broadcasts_manifest_and_prunes_relations(spark, sf001):
    rec = commands.reconciler(spark, sf001)
    scopes = K.cutoff_scopes(rec.manifest().where(F.col("task_name") == "FLEET_CORE_DWH"), rec.store.control())
    df = K.count_pairing(rec.inputs.source_rows, rec.inputs.replica_rows, scopes)
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "EqualTo(source_schema,FLTCORE)" in plan
    assert "EqualTo(target_db,FLTCORE_RAW)" in plan
    assert not any(n in plan for n in PYTHON_NODES)
    assert "payload" not in plan


def test_heavy_queries_have_no_python_nodes(spark, sf001):
    for q in (commands.reconcile_series, commands.missing_in_replica, commands.row_value_diff,
              commands.replica_duplicate_keys, commands.first_divergent_cutoff, commands.late_arrivals):
        assert not any(n in plan_of(q(spark, sf001)) for n in PYTHON_NODES)
