"""Test query results when shuffle outputs are lost, as happens after an executor failure."""

from __future__ import annotations

import pytest

from tests.support.comparing import assert_matches_sql
from tests.test_queries import QUERIES, SQL_STATEMENTS


# These queries use salting, generated IDs or counts observed during writes, so recomputation must not affect them.
@pytest.mark.parametrize(
    "name",
    [
        "ancestors_summary",
        "near_duplicate_names",
        "replacement_chains",
        "stream_node_counts",
        "term_search",
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, folders, lost_outputs, name
):
    assert_matches_sql(
        QUERIES[name](spark, folders["small"]), folders["small"], SQL_STATEMENTS[name]
    )
    assert lost_outputs
