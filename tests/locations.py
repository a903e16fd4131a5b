"""Where the test tables lie."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def odd_dir() -> str:
    """The small copy of the tables with nulls, repeats and repeated keys."""
    return data_dir("odd")
