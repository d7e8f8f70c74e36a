"""Idempotent jobs that chain operators from stored inputs to stored outputs."""
