"""Reconstruct point-in-time issue state and status transitions from the change log."""
