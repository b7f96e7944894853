"""Serialization support for the few Python functions that run on executors."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need the package installed.

    The serialized functions must not call into other modules of the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
