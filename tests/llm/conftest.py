import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS


@pytest.fixture(params=["odd", "empty"])
def pairs(request):
    """Return the (id, text) pairs of either the edge-case corpus or an empty corpus."""
    return EDGE_CASE_DOCUMENTS if request.param == "odd" else []


@pytest.fixture(scope="session")
def sample_pairs(sample_tables):
    columns = pq.read_table(
        f"{sample_tables}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    return list(zip(*columns.values()))
