import os

import pytest

from drawhouse.llm.recipe import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(params=["small", "large"])
def either_plan(request) -> None:
    """Run a test with broadcasts and coalesced partitions, then with salting and many tasks."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
