import pytest

from tillhouse.llm import packets


@pytest.fixture(scope="package", autouse=True)
def several_shards():
    """Lower the minimum shard size so that even small test inputs get one shard per task."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(packets, "LEAST_SHARD_TEXT_BYTES", 1)
        yield
