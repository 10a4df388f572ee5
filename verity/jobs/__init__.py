"""Ready-made jobs: each takes ``(spark, source_dir)`` and keyword parameters."""
