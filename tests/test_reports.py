"""Validate each built-in report against its reference SQL or a brute-force check on three datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from potsync import crosscheck
from potsync.reports import REPORTS
from tests import rows
from tests.bounds import CHECKS
from tests.compare import assert_matches_sql, connect_duckdb, get_physical_plan

# Operators that compare all pairs of rows, or that call Python for every row.
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


@pytest.fixture(scope="module")
def data_dirs(samples, odd_dir, tmp_path_factory):
    empty_dir = rows.write_tables(tmp_path_factory.mktemp("empty"), {})
    return {"sample": str(samples / "sf0.001"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Fail any job that writes or checkpoints a DataFrame with an unscalable physical plan."""

    def with_plan_check(method):
        def wrapper(df_or_writer, *args, **kwargs):
            assert not re.search(
                UNSCALABLE_OPERATOR_PATTERN,
                get_physical_plan(getattr(df_or_writer, "_df", df_or_writer)),
            )
            return method(df_or_writer, *args, **kwargs)

        return wrapper

    methods_by_class = {
        DataFrameWriter: ("save", "parquet"),
        type(spark.range(0)): ("checkpoint",),
    }
    with pytest.MonkeyPatch.context() as patch:
        for target_class, method_names in methods_by_class.items():
            for name in method_names:
                patch.setattr(
                    target_class, name, with_plan_check(getattr(target_class, name))
                )
        yield


def test_plan_check_rejects_unscalable_write(spark, checked_writes, tmp_path):
    with pytest.raises(AssertionError):
        spark.range(2).crossJoin(spark.range(2).toDF("n")).write.parquet(
            str(tmp_path / "pairs")
        )


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs, checked_writes):
    """Run the selected reports in a thread pool, since each mostly waits on small Spark jobs."""

    def run_report(dataset, report_name):
        result_df = REPORTS[report_name](spark.newSession(), data_dirs[dataset])
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_tests = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_report, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_report_matches_reference(outcomes, data_dirs, data, name):
    result, plan = outcomes[data, name].result()
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan)
    if crosscheck.has_statement(name):
        assert_matches_sql(result, name, data_dirs[data])
    else:
        with connect_duckdb(data_dirs[data]) as conn:
            CHECKS[name](result.to_pandas(), conn)
