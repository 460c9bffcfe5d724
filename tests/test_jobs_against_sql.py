"""Compare each job that has an exact result with its DuckDB reference query on sample, adversarial and empty data."""

import pytest

from logweir.plans.catalog import jobs
from logweir.plans.processing_sql import dashboard_after_batch
from tests.compare import assert_results_equal, connect_duckdb, get_reference_queries

REFERENCE_QUERIES = get_reference_queries()


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(spark, data_dir, name):
    expected = connect_duckdb(data_dir).sql(REFERENCE_QUERIES[name]).to_arrow_table()
    assert_results_equal(jobs()[name](spark, data_dir), expected)


def test_dashboard_matches_reference_query_after_each_batch(spark, data_dir):
    connection = connect_duckdb(data_dir)
    dates = connection.sql(
        "SELECT DISTINCT make_timestamp(epoch_us(broker_time))::DATE FROM topic_messages"
    ).fetchall()
    queries = [f"({dashboard_after_batch(date)})" for (date,) in dates] or [
        f"{dashboard_after_batch('2024-01-01')} LIMIT 0"
    ]
    expected = connection.sql(" UNION ALL ".join(queries)).to_arrow_table()
    assert_results_equal(jobs()["stream_to_dashboard"](spark, data_dir), expected)
