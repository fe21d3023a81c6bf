"""vidlake: a Spark engine for video-platform metadata.

Landed API responses about channels, playlists, videos and comments become a
nested, append-only lake of harvest documents; the lake is flattened into a
four-table warehouse with repeatable insert-only loads; reports, audits,
streaming jobs and models run over those tables with DataFrame operations.

Sub-packages:
  sources    -- explicit schemas and readers/writers for landing, lake and warehouse
  functions  -- column expressions (durations, integer and time parsing, text rules)
  operators  -- reusable DataFrame operators (first-wins, anti-join, nesting, top-k, graph)
  plans      -- the jobs: ingest, migration, reports, lake and landing audits, analytics
  streaming  -- Structured Streaming versions of the ingest, dedup and migration jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
