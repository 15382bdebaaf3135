"""Data sources and sinks: Parquet directories, versioned tables and the paginated feed service."""
