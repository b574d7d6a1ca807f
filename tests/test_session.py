"""Session helpers: the task-count rule and scoped settings leave the session as they found it."""

import os

import pytest

from invoicelake.session import stored, task_count, work_root
from invoicelake.streaming.state import state_partitions_of


def test_task_count_is_the_sessions_setting(spark):
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    try:
        for configured in (1, 10_000):
            spark.conf.set(key, str(configured))
            assert task_count(spark) == configured
    finally:
        spark.conf.set(key, previous)


def test_state_partitions_are_scoped(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with state_partitions_of(spark, 3):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before


def test_work_root_uses_the_sessions_checkpoint_folder(spark):
    root = work_root(spark)
    assert root and spark.sparkContext.getCheckpointDir() is not None


def test_stored_rows_leave_nothing_behind(spark):
    folder = work_root(spark).removeprefix("file:") + "/invoicelake"
    os.makedirs(folder, exist_ok=True)
    before = os.listdir(folder)
    with stored(spark.range(5)) as rows:
        assert sorted(r.id for r in rows.collect()) == [0, 1, 2, 3, 4]
        assert len(os.listdir(folder)) == len(before) + 1
    with pytest.raises(ValueError), stored(spark.range(5)):
        raise ValueError
    assert os.listdir(folder) == before
