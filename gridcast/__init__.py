"""gridcast: demand forecasting and forecast monitoring on Spark.

The library turns a keyed event table (trip requests per pickup zone) into a
dense time grid, derives leak-free features, fits and scores forecasters,
logs forecasts against actuals, watches error and feature drift, and decides
whether a retrained model may replace the serving one.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, windows,
joins and aggregations; plans in :mod:`gridcast.plans` bind them to tables.
"""

from gridcast.spec import GridSpec, DEFAULT_SPEC

__all__ = ["GridSpec", "DEFAULT_SPEC"]
