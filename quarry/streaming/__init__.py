"""Restartable Structured Streaming versions of the trip jobs (see ``trips``)."""
