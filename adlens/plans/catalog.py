"""Every job by name, for the command line and for checks."""

from __future__ import annotations

from adlens.plans import (app_jobs, click_jobs, geo_jobs, graph_jobs, ingest_jobs, log_jobs, model_jobs, profile_jobs,
                          report_jobs, tag_jobs)
from adlens.streaming import jobs as stream_jobs

_MODULES = [ingest_jobs, report_jobs, click_jobs, app_jobs, geo_jobs, tag_jobs, profile_jobs, graph_jobs, log_jobs,
            model_jobs, stream_jobs]


def _jobs() -> dict:
    out = {}
    for module in _MODULES:
        for name in getattr(module, "JOBS", []):
            out[name] = getattr(module, name)
    return out


JOBS = _jobs()
