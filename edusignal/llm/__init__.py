"""Operators for preparing language-model training data: documents, pages and embeddings.

Functions that run inside Spark tasks are shipped with the job by value, so executors
need numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
