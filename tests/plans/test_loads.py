import json

import pytest
from faregate.plans import scans
from faregate.sinks.keyed import InvalidRowError
from tests.compare import collect_rows
from tests.made_up import pull, record, response


def test_failed_pulls_are_excluded_and_written_to_audit_table(spark, inputs_from):
    pages = [
        response(1, [record()]),
        response(2, [], page_offset=1),
        response(3, [record()], pull_id=2),
    ]
    records_df = scans.paged_scan(
        spark, inputs_from(pulls=[pull(1, 1), pull(2, 1)], ridership_pages=pages)
    )
    assert collect_rows(records_df, "pull_id") == [(1,)]
    assert collect_rows(
        spark.table("audit.failed_pulls"), "pull_id", "next_offset"
    ) == [(2, 1)]
