"""Ready-to-run jobs taking (spark, source_dir), the two workflows, and SQL statements of results."""
