import os

import pytest

from tidemark.llm.queries import tokenizer_file


@pytest.fixture(scope="session")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return tokenizer_file()
