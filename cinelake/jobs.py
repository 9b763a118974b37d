"""Job discovery and registry.

A job is a public function in one of the modules below that takes `(spark, folder)`, has defaults
for all other parameters and returns a DataFrame. Such functions are added to the CLI automatically.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cinelake.analytics import (
    careers,
    directors,
    estimates,
    genres,
    keywords,
    previews,
    producers,
    releases,
    sql,
    star,
)
from cinelake.models import genres as genre_model
from cinelake.models import hiring, revenue, segments
from cinelake.network import lookalikes, partners, reach
from cinelake.plans import (
    creation,
    daily,
    incremental,
    landing,
    loading,
    rebuilding,
    strict,
    upserts,
)
from cinelake.quality import deliveries, exports, list_cells, merge_effects, stored
from cinelake.repairs import compaction, pruning, recovery, retraction
from cinelake.streaming import monitors, relay, silver

Job = Callable[..., DataFrame]

_MODULES = {
    "loads": [
        landing,
        creation,
        rebuilding,
        upserts,
        loading,
        strict,
        incremental,
        daily,
    ],
    "streams": [silver, relay, monitors],
    "checks": [exports, deliveries, list_cells, merge_effects, stored],
    "repairs": [pruning, recovery, retraction, compaction],
    "box office": [sql, star, genres, releases, producers, keywords, previews],
    "people": [careers, directors],
    "estimates": [estimates],
    "network": [partners, lookalikes, reach],
    "models": [revenue, genre_model, segments, hiring],
}


def get_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def options(job: Job) -> list[str]:
    """Return the names of a job's optional parameters."""
    return list(inspect.signature(job).parameters)[2:]


def _discover_jobs(module: ModuleType) -> list[Job]:
    def is_job(member: object) -> bool:
        if not inspect.isfunction(member) or member.__module__ != module.__name__:
            return False
        signature = inspect.signature(member)
        required_params = [
            name for name, p in signature.parameters.items() if p.default is p.empty
        ]
        return (
            required_params == ["spark", "folder"]
            and signature.return_annotation == "DataFrame"
        )

    public_members = [
        value for name, value in vars(module).items() if not name.startswith("_")
    ]
    return list(filter(is_job, public_members))


JOBS_BY_KIND = {
    kind: [job for module in modules for job in _discover_jobs(module)]
    for kind, modules in _MODULES.items()
}
JOBS = {job.__name__: job for jobs in JOBS_BY_KIND.values() for job in jobs}
