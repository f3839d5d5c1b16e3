"""Independent steps run at the same time and keep their order."""

from __future__ import annotations

import threading

from shoplens.context import side_by_side


def test_steps_run_side_by_side():
    both = threading.Barrier(2, timeout=20)

    def step(name: str) -> str:
        both.wait()  # passes only while another step runs
        return name.upper()

    assert list(side_by_side(step, ["b", "a"]).items()) == [("b", "B"), ("a", "A")]
