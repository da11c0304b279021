"""Tests for Spark session helpers and the library's cluster requirements."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tidemark.functions.components import fit_and_score
from tidemark.session import (
    RECOMMENDED_CONF,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)


def test_explicit_config_overrides_recommended_config(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    assert all(spark.conf.get(key, None) for key in RECOMMENDED_CONF)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (new_scratch_path(spark, "store") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_executors_do_not_require_package_installed(tmp_path):
    executor_script = (
        "import pickle, sys, numpy; sys.modules['tidemark'] = None; "
        "print(len(pickle.load(sys.stdin.buffer)(numpy.eye(14))['scores']))"
    )
    pickled_func = cloudpickle.dumps(fit_and_score)
    assert (
        subprocess.check_output(
            [sys.executable, "-c", executor_script], input=pickled_func, cwd=tmp_path
        ).strip()
        == b"14"
    )


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
