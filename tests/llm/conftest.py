import pytest

from areascore.llm import corpus, imatch
from areascore.operators import adjacency, joins


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, monkeypatch):
    """Run once with defaults, and once with broadcasts disabled and low hot-key thresholds."""
    if request.param == "shuffled":
        monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(imatch, "BROADCAST_TERMS", -1)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
        monkeypatch.setattr(joins, "SMALLEST_SLICE", 40)
        monkeypatch.setattr(adjacency, "LINKS_PER_TASK", 400)
