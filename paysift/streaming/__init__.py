"""Resumable jobs that incrementally update stored results as payments arrive."""
