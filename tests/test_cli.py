"""The command-line runner resolves jobs by module and function name."""

from __future__ import annotations

import pytest

from webhealth.__main__ import resolve
from webhealth.plans import health
from webhealth.streaming import jobs as streams


def test_resolve_jobs():
    assert resolve("health:dead_communities") is health.dead_communities
    assert resolve("streaming.jobs:stream_liveness") is streams.stream_liveness
    with pytest.raises(SystemExit):
        resolve("dead_communities")
