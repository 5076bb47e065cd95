import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sessioncast.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a reference encoder that calls `tokenizers` directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="session")
def sample_texts(small_sample):
    """Return the sample document texts keyed by `doc_id`."""
    documents = pq.read_table(f"{small_sample}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"], strict=True))
