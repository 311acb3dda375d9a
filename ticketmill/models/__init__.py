"""Triage models trained on past issues to predict issue type, resolution time and assignee."""
