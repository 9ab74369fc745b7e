"""Trade-event validation, reconciliation and hash-chained ledger jobs on Spark."""

from pyspark import cloudpickle

import tallyspark as _package

# Functions that run on executors (Arrow decoders, chain folds, stream state
# functions) travel by value, so executors need PySpark, pandas and pyarrow
# but not an installed copy of this package.
cloudpickle.register_pickle_by_value(_package)
