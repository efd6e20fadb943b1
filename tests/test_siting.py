"""New hospital sites against plain greedy choice over all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from accessgap.operators.within import best_coverage
from accessgap.plans import zones


def greedy(reach: dict[str, set], people: dict[str, int], k: int) -> list[tuple]:
    left, chosen = set(people), []
    while len(chosen) < k:
        gain = {s: sum(people[t] for t in ts & left) for s, ts in reach.items()}
        best = min(gain, key=lambda s: (-gain[s], s), default=None)
        if best is None or not gain[best]:
            break
        chosen.append((best, len(reach[best] & left), gain[best]))
        left -= reach[best]
    return chosen


def test_choice_counts_only_who_is_left(spark):
    # Made-up reach with ties, a tract without people and a site that adds nothing.
    people = {"t1": 5, "t2": 5, "t3": 10, "t4": None, "t5": 4}
    reach = {"a": {"t1", "t2"}, "b": {"t3"}, "c": {"t2", "t3"}, "d": {"t4"}, "e": {"t5", "t4"}, "f": {"t1"}}
    rows = [(s, t, people[t]) for s, ts in reach.items() for t in ts]
    found = best_coverage(spark.createDataFrame(rows, "site string, tract string, people long"), 10)
    assert found == greedy(reach, {t: n or 0 for t, n in people.items()}, 10) == [("c", 2, 15), ("a", 1, 5), ("e", 2, 4)]
