"""tillguard: payment analytics and fraud scoring as Spark DataFrame jobs.

Operators are pure ``DataFrame -> DataFrame`` functions; sources read and
write the lake, topic records and result files; plans compose operators into
scheduled jobs and reports; streaming runs the same logic on Structured
Streaming.
"""

import sys as _sys

__version__ = "0.1.0"

# Pandas functions of the operators run in Python workers. Shipping the
# package's functions by value lets executors run them even when this
# package is not installed there.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
