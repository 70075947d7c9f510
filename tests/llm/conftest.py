"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from tests.llm.corpus import CLUSTER_LIKE_CONF
from tests.support import configured


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test once with broadcast joins enabled and once with shuffle joins only."""
    with configured(spark, CLUSTER_LIKE_CONF if request.param == "shuffled" else {}):
        yield
