"""quarry: Spark-native jobs for recommendation, period reporting, quote
collection and full-refresh table copies.

Every job is a plain function over DataFrames.  The heavy work is declared
with the DataFrame API so that Catalyst can push filters into the scans,
prune columns and pick join strategies; Python runs only in small,
Arrow-batched helpers.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let the Python helpers that run in tasks (number formatting, fetches,
    per-task summaries) travel with their closures, so executors need not
    have this package installed.  Deployments that install it on every
    executor (or pass it with ``--py-files``) lose nothing by this."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
