"""Restartable jobs that read from sources and keep stored tables up to date."""
