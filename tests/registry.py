"""Query name to library job, with the parameters the SQL files assume."""

from __future__ import annotations

from varcove.plans import cohort_jobs, line_jobs, table_jobs
from varcove.streaming import jobs as stream_jobs


def job(name: str):
    """A function of (spark, tables_dir) running the named query."""
    if name == "delete_sample":
        return lambda s, d: table_jobs.run_delete_sample(s, d, "CH000005")
    if name == "reload_sample":
        return lambda s, d: table_jobs.run_reload_sample(s, d, "CH000002")
    if name == "reload_sample_counts":
        return lambda s, d: table_jobs.run_reload_sample_counts(s, d, "CH000002")
    if name == "region_query":
        return lambda s, d: cohort_jobs.run_region_query(s, d, "chr1", 1_000_000, 5_000_000)
    if name == "lookup_by_variant_id":
        def lookup(s, d):
            ids = cohort_jobs.distinct_ids_like(cohort_jobs.cohort_of(s, d), "rs", "7")
            return cohort_jobs.run_lookup_by_variant_id(s, d, ids)
        return lookup
    for module in (line_jobs, cohort_jobs, table_jobs, stream_jobs):
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise KeyError(name)
