"""Single-cell and spatial gene-expression analysis on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from cytoweave.dataset import Assay, Dataset

__all__ = ["Assay", "Dataset"]
__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy, pandas and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
