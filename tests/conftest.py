import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from flowlens.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the C2 JIT compiler; its overhead outweighs the benefit on small test data.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Allow one retry per failed task to mimic cluster behaviour.
    session = build_session("flowlens tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("awkward"), made_up.make_archive()
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run each `plan` in this module's selected tests concurrently; yield futures keyed by plan."""
    items = [item for item in request.session.items if item.module is request.module]
    plans = {
        item.callspec.params.get("plan"): None
        for item in items
        if hasattr(item, "callspec")
    }
    pool = ThreadPoolExecutor(4)
    yield {
        p: pool.submit(lambda plan: plan(spark, data_dir).toArrow(), p)
        for p in plans
        if p
    }
    pool.shutdown(cancel_futures=True)
