"""Shared fixtures for the Spark session, test data directories and failure injection."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from curbcast.session import build_session
from curbcast.sources import files
from curbcast.sources.tables import SCHEMAS
from curbcast.sources.versions import MANIFEST
from tests.builders import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST so that unintended timestamp shifts fail tests."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ())
    )


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that injects a failure and asserts that it is raised.

    The failure occurs just before committing an output whose path contains `path_substring`.
    """
    original_write_text = files.write_text

    @contextmanager
    def inject_failure(path_substring):
        def failing_write_text(spark, path, text):
            if path_substring in path and path.endswith(MANIFEST):
                raise InterruptedError("stopped on purpose")
            original_write_text(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(files, "write_text", failing_write_text)
            yield

    return inject_failure
