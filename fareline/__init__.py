"""fareline: Spark-native analytics for metered taxi trips.

Batch cleaning, feature derivation and reports, Spark ML fare and trip-class
models, a data-parallel neural fare regressor, and Structured Streaming fare
estimates, all expressed as DataFrame -> DataFrame and Column -> Column
functions so that Catalyst plans the work.
"""

__version__ = "0.1.0"
