"""areascope: project-portfolio and regional reporting on Spark.

The package turns per-portfolio report exports, an organisation list,
boundary features, census tables and a remote project register into the
tables behind an organisation page, a project page and an overall map page.
Every job is a Spark DataFrame plan; see README.md for the list.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Send the package's Python functions to executors inside each task.

    Arrow-batched Python steps (WKB, pattern literals, spelling keys) are
    defined in this package. Pickling them by value means executors do not
    need the package installed; an installed copy works the same way.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
