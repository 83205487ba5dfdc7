"""Streaming jobs: per-patient image counts kept current as manifest files arrive."""
