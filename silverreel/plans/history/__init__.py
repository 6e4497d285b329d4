"""Change tracking and maintenance jobs: merges, history tables, change feeds and compaction."""
