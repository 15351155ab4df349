"""Zoned timestamps, document sizes, endpoint identity and odd column names."""

import datetime as dt

import pytest

from schemaward.functions import values
from schemaward.operators import diff, histograms, profile
from schemaward.sources.endpoints import Endpoint, EndpointError, refuse_overwriting_sources
from schemaward.sources.store import scan_store


@pytest.fixture
def zurich(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def _clock(spark, *hours):
    """Points in time around the repeated hour of 2024-10-27, and times far away."""
    start = dt.datetime(2024, 10, 27, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(hours=h) for h in hours]
    times += [dt.datetime(1850, 1, 1, 0, 0, 0, 250_000, dt.timezone.utc), None]
    return spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, at timestamp")


@pytest.mark.parametrize(
    "one, other, same",
    [
        ("jdbc:mysql://h/db?useSSL=false", "jdbc:mysql://h:3306/db", True),
        ("jdbc:mysql://H/db", "jdbc:mariadb://h/db?a=b", True),
        ("jdbc:postgresql://h/db", "jdbc:postgresql://h:5432/db?user=u", True),
        ("jdbc:sqlserver://h;databaseName=db;encrypt=true", "jdbc:sqlserver://h:1433;encrypt=false;databaseName=db", True),
        ("jdbc:sqlserver://h;databaseName=a", "jdbc:sqlserver://h;databaseName=b", False),
        ("jdbc:mysql://h/db", "jdbc:mysql://h/db_copy", False),
        ("jdbc:mysql://h/db", "jdbc:mysql://h:3307/db", False),
        ("jdbc:derby:memory:db;create=true", "jdbc:derby:memory:db", True),
    ],
)
def test_a_database_is_recognised_under_another_url(one, other, same):
    source, target = Endpoint(one, "jdbc"), Endpoint(other, "jdbc")
    if same:
        with pytest.raises(EndpointError):
            refuse_overwriting_sources(source, target, ["staff"])
    else:
        refuse_overwriting_sources(source, target, ["staff"])


def test_a_schema_may_be_named_in_the_url_or_beside_it():
    source, target = Endpoint("jdbc:mysql://h/hr", "jdbc"), Endpoint("jdbc:mysql://h/other", "jdbc", schema="hr")
    assert source.identity("staff") == target.identity("staff")


def test_column_names_with_dots_and_tables_without_some_types(spark):
    table = spark.createDataFrame([(1, "x"), (1, None)], "`a.b` long, `c``d` string")
    assert histograms.table_histograms(table).count() == 3
    assert diff.diff_source_only(table, table.limit(1)).count() == 1
    assert diff.duplicate_rows(table.union(table)).count() == 2
    assert {r.column_name: r.rows for r in profile.null_counts(table).collect()} == {"a.b": 0, "c`d": 1}
    numbers = {"numbers": spark.range(3)}
    assert profile.half_second_timestamps(numbers).count() == profile.null_text_collisions(numbers).count() == 0
