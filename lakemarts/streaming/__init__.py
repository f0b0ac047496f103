"""Structured Streaming jobs over folders of delivery files.

Sources are file streams (``readStream``) over a folder to which deliveries are added in
arrival order. Every job keeps its progress and state in a checkpoint folder, so a stopped
job restarted with the same checkpoint resumes where it stopped: file sinks commit each
micro-batch exactly once, and ``foreachBatch`` sinks write into folders named by the batch
id, so a replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` beside the streaming jobs: the final result once all has arrived."""
    return (_HERE / f"{name}.sql").read_text()
