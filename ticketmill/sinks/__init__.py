"""Sinks that update catalog tables by writing new files and then switching the table location."""
