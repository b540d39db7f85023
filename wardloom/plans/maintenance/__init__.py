"""Set-based maintenance jobs for the stored tables, and the pipeline that runs them in order.

Every job commits atomically. A job given a ``run_id`` is idempotent for that id, so it can be restarted safely.
Jobs that must not be applied twice by accident have a default id and need a new one for an intentional rerun.
"""
