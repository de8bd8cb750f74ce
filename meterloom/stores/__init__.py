"""Tables updated incrementally by a scheduled or streaming job.

Every store has ``apply``, which takes a batch, and ``read``. ``apply`` is idempotent, so to
recover from a failure, replay the interrupted batch.
"""
