"""Spark jobs that validate, flatten and analyse nested site models of solar roofs."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run in tasks are serialised with them and executors
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
