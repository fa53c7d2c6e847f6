"""Test each named query against reference SQL or a brute-force result on sample, adversarial and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closecall.operators.skew import GROUP_LIMIT_CONF_KEY
from closecall.queries.catalog import named_queries
from tests import model_expectations
from tests.sql_expectations import EXPECTED_SQL
from tests.support import assert_matches_sql, settings, write_data_dir

QUERIES = named_queries()

# Session settings for the adversarial dataset: a non-UTC time zone, no auto-broadcast and a low hot-key threshold.
ADVERSARIAL_SETTINGS = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    GROUP_LIMIT_CONF_KEY: "40",
}


def check(spark, name, data_dir):
    query = QUERIES[name]
    if query in EXPECTED_SQL:
        assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)
    else:
        getattr(model_expectations, name)(query(spark, data_dir), data_dir)


@pytest.fixture(scope="module", params=["given", "hostile", "empty"])
def checks(request, spark, tmp_path_factory):
    """Run the selected checks for one dataset concurrently, since each mostly waits on small Spark jobs."""
    is_adversarial = request.param == "hostile"
    if request.param == "empty":
        input_dir = write_data_dir(tmp_path_factory.mktemp("empty"))
    else:
        input_dir = request.getfixturevalue(
            "messy_dir" if is_adversarial else "data_dir"
        )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [case["name"] for case in cases if case["checks"] == request.param]
    with settings(
        spark, ADVERSARIAL_SETTINGS if is_adversarial else {}
    ), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check, spark, name, input_dir) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()
