import pyarrow as pa
import pytest

from backtrail.llm.corpus import TRAINING_TOKENIZER, WORD_END_TOKENIZER
from backtrail.llm.tokenizer import load_tokenizer


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory for document DataFrames. Extra columns can be lists or constant values."""

    def create_documents(texts, ids=None, session=spark, **columns):
        ids = range(len(texts)) if ids is None else ids
        extra_columns = {
            name: (
                pa.array(value)
                if isinstance(value, list)
                else pa.repeat(value, len(texts))
            )
            for name, value in columns.items()
        }
        base_columns = {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
        return session.createDataFrame(pa.table(base_columns | extra_columns))

    return create_documents


@pytest.fixture(scope="session")
def byte_tokenizer():
    return load_tokenizer(TRAINING_TOKENIZER)


@pytest.fixture(scope="session", params=[TRAINING_TOKENIZER, WORD_END_TOKENIZER])
def tokenizer(request):
    return load_tokenizer(request.param)
