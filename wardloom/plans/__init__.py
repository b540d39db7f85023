"""Batch jobs.

Each job is a function that takes a Spark session and a source folder and returns a DataFrame. Jobs that write also
take a ``target`` folder; see ``wardloom.sources.database`` for details on sources and targets.
"""
