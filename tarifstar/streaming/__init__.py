"""Structured Streaming landers and the continuously upserted latest-tariff table."""
