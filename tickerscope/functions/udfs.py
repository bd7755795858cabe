"""Support for the few functions that run in Python workers."""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(*modules: ModuleType) -> None:
    """Pickle these modules' functions by value into Python workers.

    Executors then need NumPy and pandas, but not this package installed.
    """
    for m in modules:
        cloudpickle.register_pickle_by_value(m)
