import uuid

import pytest

from linkrank.workspace import Workspace


@pytest.fixture()
def work(spark) -> Workspace:
    return Workspace(spark, f"test-{uuid.uuid4().hex[:8]}")
