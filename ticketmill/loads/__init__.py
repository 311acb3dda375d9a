"""Jobs that load the export into catalog tables: full, per-project and incremental loads."""
