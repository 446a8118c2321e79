"""Spark operators that turn raw documents and web pages into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
