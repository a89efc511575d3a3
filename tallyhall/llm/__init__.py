"""Operators that turn a raw corpus into training data for language models."""

from pyspark import cloudpickle

import tallyhall

# Pickle task functions by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(tallyhall)
