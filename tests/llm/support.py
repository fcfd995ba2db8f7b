"""Test corpus builders and naive reference implementations. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

Docs = list[tuple[int | None, str | None]]


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    word_chars = (
        rng.choices("abcdefgé", k=rng.randint(3, 7)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def documents(
    spark: SparkSession, rows: Docs, conflicting_columns: str = ""
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, adding a column per name in ``conflicting_columns``."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(3), conflicting_columns
    )


def pages(
    spark: SparkSession, rows: list[tuple], conflicting_columns: str = ""
) -> DataFrame:
    """Create a DataFrame from (url, html) rows, assigning page IDs from 0."""
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    records = [
        dict(zip(schema.names, (page_id, *row))) for page_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema)),
        conflicting_columns,
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in column_names.split()})


def read_documents(data_dir: str) -> Docs:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def reference_substring_dedup(
    rows: Docs, width: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    """Return each document's remaining bytes and removed spans, using a set of all seen windows."""
    seen_windows, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen_windows:
                removed_mask[start : start + width] = b"\1" * width
            seen_windows.add(data[start : start + width])
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = remaining_bytes, [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ]
    return results


def reference_shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(1, len(words) - 4)) if words else ()
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def brute_force_components(rows: Docs) -> dict[int, int]:
    """Map each document to its connected component ID using all-pairs Jaccard similarity."""
    shingles = {doc_id: reference_shingles(text) for doc_id, text in rows}
    edges = [
        (left, right)
        for left, right in combinations(filter(shingles.get, shingles), 2)
        if 7 * len(shingles[left] & shingles[right])
        >= 3 * (len(shingles[left]) + len(shingles[right]))
    ]
    return dict(zip(shingles, shingles)) | min_reachable_ids(edges)


def min_reachable_ids(edges: list[tuple[int, int]]) -> dict[int, int]:
    adjacency, min_ids = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in min_ids:
                min_ids[node] = root
                stack += adjacency[node]
    return min_ids
