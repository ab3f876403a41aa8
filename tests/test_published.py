"""Published tables: readers see one whole run, whatever the next run is doing."""

import pytest

from staysight.plans.status import run_apply_status_changes
from staysight.plans.tables import run_build_star
from staysight.sources import published
from staysight.sources.sinks import write_parquet
from staysight.sources.tables import read_bookings, read_status_changes


def _publish(spark, folder, rows, fail=False):
    with published.new_version(spark, folder) as out:
        write_parquet(spark.range(rows), f"{out}/a")
        if fail:
            raise RuntimeError("stopped between two tables")
        write_parquet(spark.range(rows), f"{out}/b")


def test_readers_see_only_whole_versions(spark, tmp_path):
    folder = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        published.read_published(spark, folder, "a")
    _publish(spark, folder, 3)
    with pytest.raises(RuntimeError):
        _publish(spark, folder, 5, fail=True)
    assert [t.count() for t in published.read_published(spark, folder, "a", "b")] == [3, 3]
    unfinished = published.unfinished_version(spark, folder)
    assert unfinished and published.earlier_versions(spark, folder) == []
    with published.new_version(spark, folder, resume=True) as out:
        assert out == unfinished and spark.read.parquet(f"{out}/a").count() == 5
        write_parquet(spark.range(5), f"{out}/b")
    assert [t.count() for t in published.read_published(spark, folder, "a", "b")] == [5, 5]
    assert len(published.earlier_versions(spark, folder)) == 1
    assert published.unfinished_version(spark, folder) is None


def test_second_star_replaces_the_first(spark, sf0001, tmp_path):
    folder = str(tmp_path / "star")
    sizes = {r["table_name"]: (r["row_count"], r["column_count"]) for r in run_build_star(spark, sf0001, folder).collect()}
    assert {name: columns for name, (_, columns) in sizes.items()} == {
        "dim_hotel": 4, "dim_customer": 5, "dim_date": 8, "fact_bookings": 28}
    first = published.latest_version(spark, folder)
    run_build_star(spark, sf0001, folder)
    assert published.earlier_versions(spark, folder) == [first]
    for table, name in zip(published.read_published(spark, folder, *sizes), sizes):
        assert table.count() == sizes[name][0]
    assert spark.table("analysis_view").count() == sizes["fact_bookings"][0]


def test_status_changes_are_stored_with_their_counts(spark, sf0001, tmp_path):
    folder = str(tmp_path / "status")
    bookings, changes = read_bookings(spark, sf0001), read_status_changes(spark, sf0001)
    merged = run_apply_status_changes(spark, bookings, changes, folder)
    known = {r[0] for r in bookings.select("row_id").collect()}
    named = {(r[0], r[1]) for r in changes.select("change_id", "row_id").collect()}
    (counts,) = published.read_published(spark, folder, "counts")
    assert tuple(counts.first()) == (len(known), len({row for _, row in named} & known),
                                     len({change for change, row in named if row not in known}))
    again = run_apply_status_changes(spark, merged, changes, folder)
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))
