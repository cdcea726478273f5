import pytest
from tokenizers import Tokenizer

from tiergate.llm.queries import END_ID, TOKENIZER
from tiergate.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a reference encoder that tokenizes a full text and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
