"""Small array kernels that run inside tasks, on rows that Spark has already joined and filtered.

They are pickled by value with each task, so the executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
