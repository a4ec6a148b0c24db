"""Readers and writers for the delivered files and the stages between jobs."""
