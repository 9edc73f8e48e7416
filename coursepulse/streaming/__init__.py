"""Structured Streaming jobs: routing, live dashboards, alerts and stateful event processing."""
