"""Tests that queries with a plain SQL equivalent return the same results as that SQL."""

import pytest

from docketline import plain_sql, queries, settings
from tests.support import assert_same_rows, configured, get_expected_rows

QUERIES = queries.get_query_registry()
SQL_QUERY_NAMES = sorted(plain_sql.SQL_FILES)
SKEW_HANDLING_QUERIES = [
    "merge_staging_into_master",
    "incremental_merge_with_orphans",
    "refresh_dashboard_tables",
    "replay_timelines_as_of",
    "late_arriving_states",
]


@pytest.mark.usefixtures("small_limits")
@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
@pytest.mark.parametrize(
    "most_named", [1, 1000], ids=["hot refs joined", "hot refs named"]
)
def test_skew_handling_does_not_change_results(spark, awkward_dir, name, most_named):
    with configured(spark, {settings.MAX_NAMED_HOT_CASES.key: most_named}):
        assert_same_rows(
            QUERIES[name](spark, awkward_dir), get_expected_rows(awkward_dir, name)
        )
