"""NumPy and Arrow kernels that tasks run on a single batch or tile of bounded size.

They are pickled by value with each task, so executors need NumPy and PyArrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
