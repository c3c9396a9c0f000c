"""Test that every plan with reference SQL returns the same rows and types as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from ledgerloom.operators import ordered
from ledgerloom.plans.catalogue import discover_plans
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, write_tables


def get_sql_for_plan(plan):
    module_name = f"{plan.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), plan.__name__.upper(), None
    )


PLANS_WITH_SQL = {
    name: plan for name, plan in discover_plans().items() if get_sql_for_plan(plan)
}


@pytest.fixture(scope="module", params=["delivered", "odd"])
def data_dir(request, tiny_dir, tmp_path_factory):
    if request.param == "delivered":
        return tiny_dir
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected plans concurrently, since each leaves most cores idle on small tables."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    plan_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_plan(name):
        return PLANS_WITH_SQL[name](spark.newSession(), data_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(ordered, "SLICE_ROWS", 8)
        yield {name: pool.submit(run_plan, name) for name in plan_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(results, data_dir, name):
    result = results[name].result()
    assert_matches_sql(result, data_dir, get_sql_for_plan(PLANS_WITH_SQL[name]))
    assert result.num_rows, "an empty result would prove nothing"
