"""The command-line runner writes a job's result as Parquet."""

from maitred.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    assert {"tab_totals_by_venue", "load_database", "admit_booking_batch"} <= set(found)
    assert "_snapshot_store" not in found


def test_runs_a_job_with_parameters(spark, data_dir, tmp_path):
    out = str(tmp_path / "tab2")
    main(["tab_total", f"{data_dir}/sf0.01", out, "--param", "tab_id=2"])
    rows = spark.read.parquet(out).collect()
    assert [r.tab_id for r in rows] == [2]
