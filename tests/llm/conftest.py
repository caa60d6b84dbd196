import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(autouse=True)
def broadcasts_need_no_library(monkeypatch: pytest.MonkeyPatch) -> None:
    """Assert that broadcast values do not reference `landfall.llm`.

    Unlike tasks, broadcasts pickle classes by reference, and executors may not have them installed.
    """
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc: SparkContext, value: object):
        assert b"landfall.llm" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
