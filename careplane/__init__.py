"""careplane: bulk health-record (FHIR NDJSON) exports as Spark DataFrame jobs.

The package turns landed export lines into raw tables that keep each whole
document, flattens them into typed staging relations, checks their keys and
answers cohort and audit questions with Spark's own operators. Every job is a
function returning a DataFrame, so Catalyst sees one plan per question.

Layout:
    functions/  column expressions (JSON validity, references, times, codes)
    sources/    landing tables, NDJSON files, publishing sinks
    operators/  reusable DataFrame operators (latest per key, top-k, ...)
    plans/      the jobs: loads, staging, marts, questions, audits, exports
    streaming/  Structured Streaming ingest and incremental counts
"""

from careplane.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
