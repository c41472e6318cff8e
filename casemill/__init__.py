"""Build a clean corpus of court opinions on Spark and run topic modelling on it.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources``
readers and writers. ``plans`` and ``streaming`` compose them into jobs that operate on directories.
"""

__version__ = "0.3.0"
