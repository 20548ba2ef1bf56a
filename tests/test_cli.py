import os

from tidewatch import cli


def test_jobs_cover_the_plan_modules():
    names = cli.jobs()
    for expected in ("cable_risk_refresh", "incident_region_proximity", "scan_incident_feed", "incident_feed_ingest",
                     "brief_response_ingest", "latency_retention_prune", "zone_risk_overview"):
        assert expected in names
    assert "refresh_cable_scores" not in names and "generate_briefs" not in names


def test_cli_writes_a_result(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "scores")
    assert cli.main(["risk_summary", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_cli_prints_rows(spark, data_root, capsys):
    assert cli.main(["fault_alert_level", os.path.join(data_root, "sf0.001"), "--show", "5"]) == 0
    assert "alert_level" in capsys.readouterr().out
