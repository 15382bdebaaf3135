"""Check that joins too large to broadcast fall back to a shuffle join and return the same result."""

from unittest import mock

import pytest

from gaugelake.llm import corpus, exact_dedup, queries
from gaugelake.session import session_settings
from tests.comparing import assert_rows_equal, get_executed_plan, watched_writes


def without_exact_copies(spark, data_dir):
    return exact_dedup.drop_exact_duplicates(queries.documents(spark, data_dir))


@pytest.mark.parametrize(
    "query", [queries.quality_rules, queries.html_main_text, without_exact_copies]
)
def test_results_match_with_broadcast_joins_disabled(spark, small_dir, query):
    expected = query(spark, small_dir).collect()
    with (
        mock.patch.object(corpus, "MAX_BROADCAST_BYTES", -1),
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        watched_writes() as captured_writes,
    ):
        result_df = query(spark, small_dir)
        assert_rows_equal(result_df, expected)
        assert "Broadcast" not in f"{captured_writes} {get_executed_plan(result_df)}"
