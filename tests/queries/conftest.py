import pytest


@pytest.fixture(params=["usual", "odd"])
def data_dir(request, data_root):
    """Return the standard or edge-case dataset path. Edge cases use a non-default session with broadcast disabled."""
    if request.param == "usual":
        return str(data_root / "sf0.01")
    request.getfixturevalue("foreign_session")
    request.getfixturevalue("no_broadcast")
    return request.getfixturevalue("odd_folder")
