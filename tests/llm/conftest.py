import pytest

from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return get_test_data_dir("sf0.01")
