"""Continuous versions of the ingest and payment-feature jobs."""
