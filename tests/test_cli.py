"""The command line lists the jobs, runs one and loads tables."""

from __future__ import annotations

import os

from tripflow.__main__ import main


def test_run_writes_the_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "flows")
    assert main(["run", "zone_pair_monthly_flows", data_dir, "--param", "k=3", "--out", out]) == 0
    flows = spark.read.parquet(out)
    assert flows.agg({"rank": "max"}).first()[0] == 3


def test_load_replaces_tables(spark, data_dir):
    zones = os.path.join(data_dir, "zones.parquet")
    for _ in range(2):
        assert main(["load", "--table-names", "zones_loaded", "--sources", zones]) == 0
    assert spark.table("zones_loaded").count() == spark.read.parquet(zones).count()
