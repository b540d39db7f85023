"""Valid synthetic data for demos and load tests, at any scale and reproducible from a seed."""
