"""Spark jobs for an on-demand ride service: feed landing, ride preparation, pricing, the
operations dashboard, audits and streaming reports. See README.md for the layout."""
