"""Objects that a Python worker keeps for its next tasks, such as tokenizers and what they have learnt."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType


def kept(key: Hashable, make: Callable[[], object]) -> object:
    """The object made for ``key`` in this process; ``make`` runs the first time only.

    Task code arrives anew with every task, so what should outlive one is held in the module table instead.
    """
    store = sys.modules.setdefault("_probestats_kept", ModuleType("_probestats_kept")).__dict__.setdefault("store", {})
    if key not in store:
        store[key] = make()
    return store[key]
