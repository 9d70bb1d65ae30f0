"""Feature selection and binary-classifier experiments on Spark.

The library measures how classifier performance changes with the number of features
selected by a chi-square test, on tables of any size.
"""

__version__ = "0.1.0"
