"""The command-line runner lists the catalogue's queries and writes a result."""

import os

from reelhouse.__main__ import available, main


def test_available_lists_queries_only():
    names = available()
    assert {"full_refresh", "genre_metrics", "stream_audit_log", "preview_records"} <= set(names)
    assert "new_warehouse" not in names and "latest_arrival" not in names


def test_main_writes_the_result(spark, data_root, tmp_path):
    out = str(tmp_path / "preview")
    main(["preview_records", os.path.join(data_root, "sf0.001"), "--out", out])
    rows = spark.read.parquet(out).orderBy("load_id", "pos").collect()
    assert len(rows) == 3
    assert [r["pos"] for r in rows] == sorted(r["pos"] for r in rows)
