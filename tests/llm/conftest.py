import pytest
from tokenizers import Tokenizer

from minutebook.llm.queries import get_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(get_vocabulary_path())


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    return str(sample_dir / "sf0.01")
