from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cropledger.llm.corpus import TABLES
from tests.llm.support import generate_text

# Synthetic texts that exercise the operators' edge cases.
_EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a\N{NO-BREAK SPACE}b\x1c\x85c",
    "ab c",
    "a  b\nc",
    "A b\tc\n\n",
    "<|endoftext|> it's 😀 #*$%&|<>",
    "same line\n \nsame line\r\n \nsame line",
    "again " * 300,
    f"{generate_text(10, 1)} {generate_text(40, 2)} {generate_text(10, 1)}",
    generate_text(30_000, 3),
]


@pytest.fixture(scope="session")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory with the small corpus plus edge-case texts and rows with null values."""
    edge_case_rows = {
        "documents": [
            {"doc_id": 2**33 + i, "text": text}
            for i, text in enumerate(_EDGE_CASE_TEXTS)
        ],
        "pages": [{"page_id": -1}, {"page_id": -2, "url": "", "html": ""}],
        "labels": [{"doc_id": 2**33}, {"doc_id": -1, "quality": 1, "toxic": 0}],
    }
    tables_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(edge_case_rows[name], table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, table]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def corpus_duck(corpus_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
    )
    return connection
