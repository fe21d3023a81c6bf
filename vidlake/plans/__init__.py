"""The jobs: ingest, migration, reports, lake and landing audits, analytics and models."""
