"""Sessions without a configured checkpoint folder still run the jobs that checkpoint."""

import os
import subprocess
import sys
import textwrap

from conftest import ROOT, data_dir


def test_jobs_run_without_a_checkpoint_setting(tmp_path):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "4").getOrCreate())
        assert spark.conf.get("spark.checkpoint.dir", None) is None
        from gridcast.plans import models
        row = models.model_training_job(spark, {data_dir("sf0.001")!r}).first()
        print("trained", row.n_rows)
    """)
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir), PYTHONPATH=ROOT)
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "trained" in out.stdout
