import pytest


@pytest.fixture(scope="session")
def folder(data_root):
    return str(data_root / "sf0.01")
