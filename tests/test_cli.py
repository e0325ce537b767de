"""The command-line jobs print one result line."""

import math
import os
import subprocess
import sys

from stratum.plans import csv_jobs as C

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    """Lines that a command prints."""
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run([sys.executable, "-m", "stratum.cli", *map(str, args)],
                         capture_output=True, text=True, env=env, cwd=ROOT, timeout=600, check=True)
    return [line for line in out.stdout.splitlines() if line.strip()]


def test_price_variance_prints_one_line(spark, sf001):
    lines = os.path.join(sf001, "listing_lines.parquet")
    printed = run("price-variance", "--lines", lines)
    assert len(printed) == 1
    mean, var, count = printed[0].split()
    expected = C.price_variance(spark.read.parquet(lines)).first()
    assert int(count) == expected["count"]
    assert math.isclose(float(mean), expected["mean"]) and math.isclose(float(var), expected["var"])


def test_jobs_take_csv_paths(tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text('id,name,price,nights\n1,"a, b",10,2\n2,c,20,1\n')
    assert run("price-mean", "--csv", tmp_path / "exports") == ["15.0 2"]
    assert run("price-variance", "--csv", tmp_path / "exports") == ["15.0 25.0 2"]
    for name in ("train.csv", "test.csv"):
        (tmp_path / name).write_text("a,y\n" + "".join(f"{i},{i}\n" for i in range(9)))
    run("cv", "--train", tmp_path / "train.csv", "--test", tmp_path / "test.csv", "--epochs", 5, "--out", tmp_path / "out")
    written = [line for part in sorted((tmp_path / "out").glob("part-*")) for line in part.read_text().splitlines()]
    assert written[0] == "true,pred" and [float(line.split(",")[0]) for line in written if line != "true,pred"] == list(range(9))
