"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest

from marquee.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


ROOTS = [name for name in ("sf0.001", "odd") if os.path.isdir(data_root(name))]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(cores=8, app="marquee-tests")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set("spark.marquee.store", str(tmp_path_factory.mktemp("store")))
    yield session
    session.stop()


@pytest.fixture(params=ROOTS)
def root(request):
    return data_root(request.param)
