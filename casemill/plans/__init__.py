"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under the cluster's
shared checkpoint directory. A module ``x_sql`` defines the expected results of ``x`` in DuckDB SQL,
and the tests compare the two.
"""

from collections.abc import Callable


def job[Job: Callable](function: Job) -> Job:
    """Mark a function as a job, exposing it in the CLI under the same name."""
    function.is_job = True
    return function
