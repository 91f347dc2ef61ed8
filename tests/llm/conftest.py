import pytest

from levybook.llm.batches import BATCH_BYTES_SETTING


@pytest.fixture(autouse=True)
def unchanged_batch_size(configure):
    """Reset the Arrow batch size limit that operators set on the session, so it does not leak between tests."""
    configure({BATCH_BYTES_SETTING: None})


@pytest.fixture(scope="session")
def large_county(samples):
    return str(samples / "sf0.1")
