"""A data lake for cryptocurrency exchange rates, built on PySpark.

Quote API responses are processed through landing, raw and refined layers; analytics, models and
streaming jobs consume the result. See the README for an overview of the packages.
"""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run on executors by value, so this package does not need to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
