import pytest

from halfstar.llm.encoding import Encoder, get_vocabulary_path
from halfstar.llm.queries import BYTE_VOCABULARY
from halfstar.llm.surrogates import KEY_VARIABLE
from tests.llm.samples import make_docs_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_docs_df(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs_df(spark, [])


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder(spark, get_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(autouse=True)
def surrogate_key(monkeypatch):
    monkeypatch.setenv(KEY_VARIABLE, "a key made up for the tests")
