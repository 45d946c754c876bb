"""Predict insurance claim losses from wide, mostly categorical tables with PySpark.

Package layers, from lowest to highest:

* ``functions``: column expressions
* ``operators``: DataFrame transformations
* ``sources``: readers and writers
* ``learning``: encoders, learners, cross-validation and model persistence
* ``plans`` and ``streaming``: end-to-end batch and streaming jobs
* ``queries``: each job and report bound to a directory of Parquet tables
"""

__version__ = "0.1.0"
