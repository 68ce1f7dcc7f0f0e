"""Batch jobs that build, repair, convert and export stored tables."""
