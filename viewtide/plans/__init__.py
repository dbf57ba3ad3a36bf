"""Complete jobs, from the datasets in a folder to a result.

Each job is a function of a session and the data folder, and returns its result. A batch job that
stores tables takes an ``output_dir``, and a streaming job takes a ``StreamRun``; without them the
tables last as long as the application. Times in results are UTC clock readings without a zone.

Beside each module, ``<module>_sql.py`` states the same results as plain DuckDB SQL, for the tests.
"""

from viewtide.plans import (
    activity,
    audience,
    enrichment,
    lateness,
    learning,
    messages,
    navigation,
    ranking_reports,
    ranking_streams,
    rankings,
    totals,
    users,
    view_log,
    words,
)
from viewtide.plans._job import JOBS

__all__ = [
    "JOBS",
    "activity",
    "audience",
    "enrichment",
    "lateness",
    "learning",
    "messages",
    "navigation",
    "ranking_reports",
    "ranking_streams",
    "rankings",
    "totals",
    "users",
    "view_log",
    "words",
]
