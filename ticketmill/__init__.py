"""Export an issue tracker's database to a warehouse with Spark, validate it and report on it."""

from ticketmill.sources.tracker import Tracker

__all__ = ["Tracker"]
