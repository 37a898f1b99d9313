from unittest.mock import MagicMock

import pytest

from hirelake.session import make_unique_path, get_shared_folder, run_concurrently


def session_without_shared_folder(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_make_unique_path_returns_distinct_paths_under_shared_folder(spark):
    first = make_unique_path(spark, "job")
    second = make_unique_path(spark, "job")
    assert first != second
    assert first.startswith(get_shared_folder(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder(master))


def test_local_session_sets_default_checkpoint_dir():
    session = session_without_shared_folder("local[2]")
    checkpoint_dir = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
