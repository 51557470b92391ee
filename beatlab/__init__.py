"""beatlab: Spark-native analytics for labelled, fixed-length signals such as ECG heartbeats.

Every operator is a plain function from DataFrames to a DataFrame, usable with
``DataFrame.transform``. The caller owns the SparkSession; nothing here creates one.

Sub-packages:

- ``sources``   reading, validating and storing delivered beats, scores, logs and model tables
- ``functions`` column expressions (seeded draws, argmax, log-softmax) and NumPy kernels run in Arrow batches
- ``operators`` relational operators: tables, sampling, spectral features, scoring, fusion, fitting, metrics
- ``plans``     whole jobs composed from the operators (preparation, training and test flows)
- ``streaming`` Structured Streaming versions of ingestion and the live reports
"""

from pyspark import cloudpickle as _cloudpickle

# Kernels run inside Python workers on executors. Pickling the package by value lets an
# executor run them without the package being installed on its host.
_cloudpickle.register_pickle_by_value(__import__(__name__))

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
