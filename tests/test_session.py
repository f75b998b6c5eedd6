import subprocess
import sys
import threading
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tickertone.models import topics
from tickertone.session import run_in_parallel, is_single_process, new_scratch_path


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a SparkSession stub. The master URLs and paths passed to it are placeholders."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    paths = {new_scratch_path(cluster_session, "step") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith("hdfs:///shared/tickertone/step-") for path in paths
    )


def test_only_local_session_falls_back_to_temp_dir():
    assert new_scratch_path(make_fake_session("local[2]", {}), "step")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "step")


@pytest.mark.parametrize(
    ("master", "expected"),
    [("local", True), ("local[*]", True), ("local-cluster[2,1,1024]", False)],
)
def test_detects_single_process_masters(master, expected):
    assert is_single_process(make_fake_session(master, {})) is expected


def test_task_helpers_unpickle_without_package_installed():
    worker_script = "import pickle, sys; sys.modules['tickertone'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(topics._infer_topic_distributions),
        check=True,
    )


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(3, timeout=60)

    def step(index: int) -> tuple[int, bool]:
        barrier.wait()
        return index, threading.current_thread() is threading.main_thread()

    assert run_in_parallel(
        spark, lambda: step(0), lambda: step(1), lambda: step(2)
    ) == [(0, True), (1, False), (2, False)]
    assert run_in_parallel(spark) == []


def test_failed_step_does_not_cancel_other_steps(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1 / 0, *[lambda: finished.append(True)] * 8)
    assert len(finished) == 8
