"""Send a model of bounded size to the Python workers, once for each worker."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function that gives ``value`` inside tasks.

    A worker unpacks the value once and keeps it over its tasks, together with
    whatever the value has cached meanwhile.
    """
    sent = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get() -> Any:
        if "value" not in sent.value:
            sent.value["value"] = cloudpickle.loads(sent.value.pop("packed"))
        return sent.value["value"]

    return get
