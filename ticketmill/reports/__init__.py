"""Downstream reports for teams, covering backlog, turnaround time, users, fields, labels and links."""
