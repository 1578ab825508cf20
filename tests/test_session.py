"""Jobs that store intermediate tables run without ``spark.checkpoint.dir``."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# A session takes its settings when its process starts, so each case has its own.
PROGRAM = """
from pyspark.sql import SparkSession
from sparkfold.session import cut_lineage, fresh_dir, shared_dir
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert shared_dir(spark) == shared_dir(spark)
path = fresh_dir(spark, "numbers")
spark.range(5).write.parquet(path)
print("rows", cut_lineage(spark.read.parquet(path)).count())
"""


def test_local_session_without_the_setting_stores_tables(tmp_path):
    env = {k: v for k, v in os.environ.items() if k not in ("PYSPARK_SUBMIT_ARGS", "SPARK_CONF_DIR")}
    run = subprocess.run([sys.executable, "-c", PROGRAM], cwd=ROOT, text=True, capture_output=True,
                         env=env | {"PYTHONPATH": ROOT, "SPARK_CONF_DIR": str(tmp_path)}, timeout=300)
    assert "rows 5" in run.stdout, run.stderr
