"""Shared storage locations come from the session's checkpoint setting."""

import os
import subprocess
import sys

from partnerlake.session import materialize, new_workspace, qualified_path, shared_root


def test_workspaces_live_under_the_checkpoint_dir(spark):
    root = shared_root(spark)
    set_on_session = spark.conf.get("spark.checkpoint.dir", None)
    assert set_on_session is None or root == set_on_session.rstrip("/")
    assert spark.sparkContext.getCheckpointDir().split("://")[-1].removeprefix("file:").startswith(root.split("://")[-1])
    first, second = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert first != second and first.startswith(root) and os.path.isdir(first)


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).withColumnRenamed("id", "n").filter("n % 3 = 0")
    cut = materialize(df, "test")
    assert sorted(r["n"] for r in cut.collect()) == list(range(0, 100, 3))
    assert "Filter" not in cut._jdf.queryExecution().optimizedPlan().toString()


def test_qualified_path_has_a_scheme(spark, scratch):
    assert qualified_path(spark, scratch).startswith("file:")


def test_local_session_without_a_checkpoint_setting(tmp_path):
    """A process of its own with an empty configuration folder: jobs that store intermediate data still run."""
    script = (
        "from partnerlake.session import local_session, materialize, new_workspace\n"
        "spark = local_session(cores=1, shuffle_partitions=1)\n"
        "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
        "assert materialize(spark.range(3), 'step').count() == 3\n"
        "assert new_workspace(spark, 'a') != new_workspace(spark, 'b')\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
