import os

import pytest

from metacohort.session import local_session

TABLE_NAMES = [
    "read_pairs", "alignments", "contigs", "genes", "protein_hits", "catalogue", "taxonomy",
    "taxon_calls", "bin_lines", "bin_scores", "bin_quality", "bin_taxonomy",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return local_session(4, shuffle_partitions=4, app="metacohort-tests")


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
