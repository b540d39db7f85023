"""Analytics on workload, patient journeys, occupancy, revenue and diagnoses. No job modifies a source table."""
