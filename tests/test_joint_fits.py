"""Fits that are grown together, against the same fits grown apart and against planted signal."""

import os

import numpy as np
import pytest

from churnwise.functions.workers import keep_in_worker


@pytest.fixture(scope="module")
def data():
    draw = np.random.default_rng(5)
    x = np.c_[draw.normal(size=(600, 3)), draw.integers(0, 2, (600, 2))]
    y = (x[:, 0] + x[:, 3] > 0.5).astype(int)
    x[::50, 1] = np.nan  # missing values
    return x, y, np.arange(600) % 3


CUTS = [np.linspace(-2, 2, 31)] * 3 + [np.array([0.5])] * 2


def test_workers_keep_what_they_built_from_job_to_job(spark):
    def build(_):
        made = []
        keep_in_worker("test", "1", lambda: made.append(1))
        return os.getpid(), len(made)

    one = spark.sparkContext.parallelize([0], 1)
    runs = [one.map(build).collect()[0] for _ in range(40)]
    assert sum(built for _, built in runs) == len({pid for pid, _ in runs}) < 40
