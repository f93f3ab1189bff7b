from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from leadvalue.llm.queries import tokenizer_path


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that tokenizes a full text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
