"""Pickle Python helpers by value so executors can run them without the package installed."""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_module_by_value(module_name: str) -> None:
    """Register a module or package so its code is serialized with the tasks that call it.

    Its functions may use other libraries, but any module they use from this package must also be
    registered.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from a registered module together with its class definition.

    A regular broadcast pickles the class by reference only.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
