"""The command line lists the jobs and runs one end to end."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_convert_hour_command(spark, sf_small, tmp_dir):
    from plinth.functions.timeparts import hour_partition_columns
    from plinth.sources.tables import read_table
    src, dst = os.path.join(tmp_dir, "logs"), os.path.join(tmp_dir, "converted")
    lines = read_table(spark, sf_small, "ad_events")
    lines.withColumns(hour_partition_columns("log_hour")).drop("log_hour") \
        .write.partitionBy("year", "month", "day", "hour").json(src)
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-m", "plinth", "convert-hour", src, dst, "2027-03-05 13:00"],
                          env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert os.path.isdir(os.path.join(dst, "year=2027", "month=03", "day=05", "hour=13"))
