import pytest

from rowmark.llm.queries import read
from tests.support import sample_folder


@pytest.fixture
def texts(table):
    """Build a documents DataFrame from strings, with a zero-based ``doc_id``."""
    return lambda *values: table(
        "doc_id bigint, text string", *enumerate(values)
    ).coalesce(2)


@pytest.fixture
def sample(spark):
    """Read one of the sample tables."""
    return lambda name, scale="sf0.01": read(spark, sample_folder(scale), name)
