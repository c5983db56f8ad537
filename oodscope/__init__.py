"""Out-of-distribution detection and its evaluation as Spark DataFrame jobs.

Detectors are fitted on in-distribution (ID) features, every sample is scored,
scores are reduced to ROC metrics, and stored results become leaderboards and
comparative analytics. OOD is the positive class and a higher score means
"more OOD" throughout.
"""

import sys

from pyspark import cloudpickle

# Python tasks receive this package's functions by value, so executors need
# not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
