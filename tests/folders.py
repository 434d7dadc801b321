"""Folders of the test tables."""

from __future__ import annotations

import os
from pathlib import Path


def data_dir(scale: str) -> str:
    """Folder of the raw tables at one scale (sf0.001, sf0.01, sf0.1)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
