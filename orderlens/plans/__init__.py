"""Composed jobs: Silver, Gold, analysis queries, dashboard pages, layer rebuilds."""
