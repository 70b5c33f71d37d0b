import os
from contextlib import contextmanager

import pytest

from tastegrid.operators.sweeps import BlockedRatings
from tastegrid.session import build_session
from tastegrid.sources import files
from tests.samples import write_edge_case_folder, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def typical_dir(data_root):
    """Return a data directory with enough ratings to train a model."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower the size thresholds so that small test tables exercise the salting, sharding and splitting code paths."""
    thresholds = {
        "skew.SALT_ABOVE_BYTES": -1,
        "skew.HOT_ROWS": 12,
        "search.SHARD_BYTES": 700,
        "splitting.ROWS_PER_RUN": 50,
        "sweeps.CELLS_PER_BLOCK": 60,
        "graph.EDGES_PER_PIECE": 100,
        "baskets.ITEMS_PER_BASKET": 8,
        "co_ratings.PARTNERS_PER_TASK": 300,
        "co_ratings.HUB_SHARE": 1,
    }
    for name, value in thresholds.items():
        monkeypatch.setattr(f"tastegrid.operators.{name}", value)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["as_is", "as_if_huge"])
def at_any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def swept_vectors(monkeypatch):
    """Record how many vectors are passed to each `BlockedRatings.sweep` call for shuffling."""
    counts, original_sweep = [], BlockedRatings.sweep

    def sweep_spy(matrix, vectors, *args):
        counts.append(vectors.count())
        return original_sweep(matrix, vectors, *args)

    monkeypatch.setattr(BlockedRatings, "sweep", sweep_spy)
    return counts


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that makes a job fail just before it writes the given commit marker."""
    original_create_text = files.create_text

    @contextmanager
    def inject_failure(marker: str):
        def fail_on_marker(session, path, text):
            if path.endswith(f"{marker}.json"):
                raise InterruptedError("stopped by the test")
            original_create_text(session, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, "create_text", fail_on_marker)
            yield

    return inject_failure
