"""Data ingestion and export: staged batches, full-database CSV loads, exports and samples."""
