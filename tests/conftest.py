from __future__ import annotations

import os
from pathlib import Path

import pytest
from cytoweave.session import create_local_session
from tests.inputs import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR on which accuracy is measured",
    )


@pytest.fixture(scope="session")
def spark():
    return create_local_session(memory="8g", attempts=2)


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    """Directory of input tables large enough for accuracy tests."""
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--scale", "sf0.01")
    )


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Directory of input tables whose slices have hundreds of spots and thousands of beads."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    """Directory of the smallest input tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_dir, output_dir)
    return str(output_dir)
