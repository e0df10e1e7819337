"""Partition sizing for large inputs."""

from emporium.session import scale_settings, shuffle_partitions


def test_partitions_grow_with_input():
    tb = 1024**4
    assert shuffle_partitions(100 * tb, 8000) == 2_457_600
    assert shuffle_partitions(1024**2, 8) == 24


def test_skew_handling_is_on():
    settings = scale_settings(1024**3, 64)
    assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert settings["spark.sql.session.timeZone"] == "UTC"


def test_command_line_lists_every_job():
    from emporium.cli import jobs

    names = jobs()
    assert "monthly_sales_trend" in names and "refresh_warehouse" in names
    assert len(names) >= 88
