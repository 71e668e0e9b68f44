"""Loads read a table no more often than they must. All responses here are made up for the tests."""

import pytest
from tallydock.sinks.versioned import VersionedTable
from tests.support.compare import collect_sorted
from tests.support.landing import create_df
from tests.support.scans import noted_scans


@pytest.mark.parametrize(
    "keys, expected",
    [
        ([1, None, 3], [(None, 2), (1, 2), (2, 1), (3, 1)]),
        ([3, 3], [(None, 1), (1, 1), (2, 1), (3, 1), (3, 1)]),
        ([], [(None, 1), (1, 1), (2, 1)]),
    ],
)
def test_merge_range_partitions_rows_once(spark, out_dir, keys, expected):
    def merge(ids):
        updates_df = create_df(spark, "id int, units bigint", [(key, 1) for key in ids])
        table.merge(
            updates_df,
            ["id"],
            lambda old, new: old.union(new)
            .groupBy("id")
            .sum("units")
            .toDF(*updates_df.columns),
        )

    table = VersionedTable(spark, out_dir, ["id"])
    merge([None, 1, 2])
    with noted_scans(spark) as scans:
        merge(keys)
    assert collect_sorted(table.read()) == expected
    assert scans.plans.count("rangepartitioning") == 1
