"""Per-frame helpers that run inside detection tasks."""

import sys

from pyspark import cloudpickle

# Pickle these helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
