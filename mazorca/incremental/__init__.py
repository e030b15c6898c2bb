"""Incremental loads that update stored tables batch by batch instead of rebuilding them.

Each ``apply_*`` function takes a ``TableStore``, a batch and a batch label. The batch and its label
are committed atomically, so replaying a batch is a no-op and a failed batch leaves the previous
tables readable.

Functions that take a source need no labels. They track processed inputs in a ledger, so rerunning
one against the same output loads only new data, including late-arriving data.
"""
