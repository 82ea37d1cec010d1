"""Data sources and sinks: files, tables, messages, databases and generators."""

import sys

from pyspark import cloudpickle

# The codecs run in Python workers. Pickle them by value so executors don't need tillflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
