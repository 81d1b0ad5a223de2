"""Sentiment classification and corpus analytics for film reviews, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
