"""Preparation of text corpora for language-model training: classifiers, token counts and
files, fingerprints, near duplicates, decontamination, licence scans, scoring and packing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so only the driver needs it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
