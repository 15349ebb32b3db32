"""Additional fixtures for the training-data operator tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_files() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of vocabulary files")
