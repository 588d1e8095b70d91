"""Every query against its SQL or, where it has none, against a brute-force solution."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from afterbell.queries import catalog, get_query_sql
from tests.brute_force import CHECKS
from tests.comparing import assert_tables_equal, run_sql

QUERIES = catalog()
# Column types cannot be detected from files without rows.
QUERIES_REQUIRING_ROWS = {"csv_external_inferred"}
# Splits are too rare for the smaller sample to hold one.
SAMPLE_FIXTURE_OVERRIDES = dict.fromkeys(
    ["unadjusted_splits", "split_adjusted_returns"], "larger_sample_data"
)
CASES = [
    *(pytest.param("awkward_data", name) for name in QUERIES),
    *(
        pytest.param(
            SAMPLE_FIXTURE_OVERRIDES.get(name, "sample_data"),
            name,
            marks=pytest.mark.sample,
        )
        for name in QUERIES
    ),
    *(
        pytest.param("empty_data", name)
        for name in QUERIES
        if name not in QUERIES_REQUIRING_ROWS
    ),
]


@pytest.fixture(scope="module")
def results(spark, request):
    """The results of all selected cases, as futures. One small query leaves most cores idle, so four run at once."""

    def run(name, data_dir):
        return QUERIES[name](spark.newSession(), str(data_dir)).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == test_query.__name__
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(
            run, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query(results, request, data, name):
    result = results.pop((data, name)).result()
    data_dir = request.getfixturevalue(data)
    assert (result.num_rows == 0) == (data == "empty_data")
    if name in CHECKS:
        CHECKS[name](result.to_pandas(), data_dir)
    else:
        assert_tables_equal(result, run_sql(data_dir, get_query_sql(QUERIES[name])))


def test_every_query_is_described_and_has_one_way_of_being_checked():
    for name, query in QUERIES.items():
        assert query.__doc__, name
        assert (get_query_sql(query) is None) == (name in CHECKS), name
