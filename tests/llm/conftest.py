import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample):
    return pq.read_table(f"{sample.folder}/documents.parquet").to_pylist()
