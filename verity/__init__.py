"""verity: config-driven data-quality validation on Spark.

Rules declared in a config table or in nested JSON-style suites (nulls, ranges,
lengths, blanks, positive values, patterns, future dates, duplicate keys and
custom SQL) run as DataFrame operations over a whole table or one day's load.
Each rule yields an audit record with its counts, a verdict against a threshold
and a sample of failing rows. Around that core sit volume measures, result-log
analytics, profiling, staging and streaming jobs.

Layout:

- ``sources``   -- table resolution, daily slices, rule config, staging, result log
- ``functions`` -- Column builders: violation predicates, verdicts, labels, JSON
- ``operators`` -- DataFrame operators: shared-scan scoring, duplicates, samples,
  volume, profiling, item analytics, result-log analytics
- ``plans``     -- whole runs: daily / full suites, audit records, run variants,
  config checks, quality gates, rule suggestions
- ``streaming`` -- Structured Streaming jobs for arriving loads
- ``jobs``      -- ready-made jobs taking ``(spark, source_dir)``
"""

from verity.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
