"""thermoflow: sensor temperature feeds and per-user alerts on Apache Spark.

The library turns keyed JSON logs of temperature readings and alert-rule updates
into typed tables, smooths each sensor's values over five-minute tumbling
windows with an order-dependent halving fold, drops late readings, publishes a
throttled current-value feed, joins every change against the per-user rule
lists in force at that moment, applies per-rule cooldowns and renders the
resulting alerts as notification mails.

Every job is a function from DataFrames to a DataFrame; batch and Structured
Streaming forms share the same operators.
"""

__version__ = "0.4.0"

__all__ = ["schemas", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so Arrow-batched steps run
# on executors that do not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
