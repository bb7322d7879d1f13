"""Entry points for every job and analysis, each taking a Spark session and a data folder.

The folder holds the tables ``ratings``, ``movies``, ``rating_feed``, ``rating_files``,
``rating_lines``, ``title_lines`` and ``report_runs``; see ``folder.DataFolder``. Queries write
any output under their ``output_dir``, or by default in a new folder under ``spark.checkpoint.dir``.

Each module's companion ``<module>_sql`` holds DuckDB reference SQL for its exact queries, which
the tests compare against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crossgrain.queries import (
    loading,
    rankings,
    reports,
    sketches,
    streams,
    upkeep,
    users,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        reports,
        loading,
        upkeep,
        rankings,
        users,
        sketches,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
