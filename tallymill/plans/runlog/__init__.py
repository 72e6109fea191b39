"""Writing, parsing and analysis of the GDP job's append-only run log.

Example line: ``2024-March-05-16-30-00, Finished, do_Load``. Clocks can be wrong, so events are
always ordered by ``line_id`` rather than by timestamp.
"""
