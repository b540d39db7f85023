"""Standard reports and the job that publishes them together. Column names match what report consumers expect."""
