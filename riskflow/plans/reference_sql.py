"""Reference SQL kept beside the jobs it describes.

Each ``.sql`` file in this folder states, in plain SQL over the source tables (views
named after them), what one job returns.  The test suite runs them in an embedded SQL
engine and compares the results with the Spark jobs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
