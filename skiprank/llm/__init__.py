"""Operators that prepare text, conversations and embeddings for training language models.

This package builds on the shared ``skiprank.plans`` utilities. The ranking code does not depend
on it.
"""

from pyspark import cloudpickle

import skiprank

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(skiprank)
