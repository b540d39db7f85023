"""Data jobs for a hospital network, on Apache Spark.

- ``wardloom.schema`` defines the table schemas and constraints.
- ``wardloom.sources`` reads tables, publishes changes and handles CSV.
- ``wardloom.functions`` provides column expressions; ``wardloom.operators`` provides generic DataFrame operators.
- ``wardloom.plans`` and ``wardloom.streaming`` compose those into the batch and streaming jobs.
"""

__version__ = "0.1.0"
