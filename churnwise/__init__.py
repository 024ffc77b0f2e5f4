"""Customer churn analytics on Spark.

The package turns a raw retail invoice log into a cleaned transaction table,
product segments, point-in-time customer features with a segment-dependent
churn label, and tuned churn classifiers.  Every step is a DataFrame
transformation or a Spark ML estimator, so the same code runs on a laptop and
on a cluster.

Layout:

* ``sources``    -- typed readers and writers (Parquet, CSV, spreadsheet workbooks)
* ``functions``  -- column expressions and the constants the rules depend on
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- the named jobs, each taking ``(spark, data_dir)``
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Send this package's functions to Python workers by value.

    Executors then run the pandas/numpy task code without the package being
    installed on them.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
