"""Fixtures for the corpus operator tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]
