"""Update warehouse tables incrementally as comments and edits arrive, instead of re-exporting."""
