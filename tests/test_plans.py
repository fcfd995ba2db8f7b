"""Tests for stopping and resuming multi-stage pipelines."""

import numpy as np
import pytest

from cropledger.errors import InputError
from cropledger.plans import sql
from cropledger.plans.stages import run_stages
from cropledger.sources.store import Store


def test_stages_run_only_when_stale(spark, out_dir):
    def run(version, **options) -> str:
        executed = []
        stages = {name: lambda name=name: executed.append(name) for name in "abc"}
        run_stages(Store(spark, out_dir), stages, version, **options)
        return "".join(executed)

    with pytest.raises(InputError, match="'a' must be run before stage 'b'"):
        run("first", only="b")
    with pytest.raises(InputError, match="no stage 'd'"):
        run("first", only="d")
    assert [run("first", only="a"), run("first"), run("first")] == ["a", "bc", ""]
    assert [run("first", only="b"), run("first"), run("second")] == ["b", "c", "abc"]
    assert run("second", settings={"b": 2023}) == "bc"
