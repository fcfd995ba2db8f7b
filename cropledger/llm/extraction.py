"""Extract the main text of web pages by removing boilerplate shared with neighbouring URLs.

Pages on the same host that are adjacent in path order usually share a template. Each page's lines
are aligned with each neighbour's by longest common subsequence (LCS), and shared lines are removed.
This misses boilerplate that varies between pages, such as adverts and comments, so lines that the
markup places outside the article are removed too. Sorting and pairing use only line hashes.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from cropledger.llm.alignment import lcs_indices
from cropledger.llm.batches import with_computed_columns
from cropledger.llm.markup import Page, Zone, parse_page
from cropledger.llm.urls import extract_host, extract_path
from cropledger.operators.keyed import first_per_key
from cropledger.operators.lookup import LookupTable, estimate_row_bytes
from cropledger.operators.ordering import with_row_number
from cropledger.sources.scratch import materialize, materialize_with_metrics

# Number of pages on each side of a page that it is compared with.
NEIGHBOUR_WINDOW = 4

# Without article markup, a line is removed if at least half of this many nearest neighbours have it.
MAX_NEIGHBOURS = 4

# A neighbour sharing at least this fraction of a page's main text is ignored as a near-duplicate.
DUPLICATE_OVERLAP_THRESHOLD = 0.9

# Within article markup, a line is removed only if all neighbours, and at least this many, have it.
MIN_ARTICLE_MATCHES = 3

# Number of consecutive pages of a host that are paired in one window partition.
PAGES_PER_CHUNK = 32


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text``, extracted using ``html`` and ``url``, and ``n_shared_lines`` removed.

    Blocks appear in page order, separated by blank lines. Null HTML produces empty text. A page
    with no host, or the only page on its host, has no neighbours and is extracted from its markup
    alone. Pages on a host with identical lines are compared as one page under their minimum path,
    but duplicate rows are preserved in the output. Ties on path are broken by a hash of the lines.
    """
    signatures = materialize(_page_signatures(pages))
    shared = with_computed_columns(
        _with_neighbours(signatures), "paired", _find_shared_lines, "shared array<int>"
    )
    shared = shared.filter(F.size("shared") > 0).select("host", "digest", "shared")
    size_bytes = F.sum(estimate_row_bytes(shared) + 4 * F.size("shared"))
    shared, metrics = materialize_with_metrics(shared, size=size_bytes)

    input_row = F.struct("*").alias("given")
    nested = pages.drop("text", "n_shared_lines").select(
        input_row, extract_host("url").alias("host"), "url"
    )
    parsed = with_computed_columns(
        nested, "given.html", _extract_main_lines, "digest string, lines array<string>"
    )
    joined = LookupTable.measured(shared, metrics["size"] or 0).join(
        parsed, ["host", "digest"], "left", identity=["url"], key_source=signatures
    )
    shared_indices = F.coalesce("shared", F.array())
    content_lines = F.filter(
        "lines", lambda _, idx: ~F.array_contains(shared_indices, idx)
    )
    new_columns = {
        "text": F.array_join(content_lines, "\n\n"),
        "n_shared_lines": F.size(shared_indices),
    }
    return joined.withColumns(new_columns).select("given.*", *new_columns)


def _page_signatures(pages: DataFrame) -> DataFrame:
    """Return the path, line hashes and main-text line lengths of each page that has a host."""

    def compute_signature(page: Page) -> dict:
        main_zone = page.main_zone()
        signature = {
            "hashes": [xxh3_64_intdigest(line.encode()) >> 1 for line in page.lines],
            "lengths": [
                len(line) * (zone >= main_zone)
                for line, zone in zip(page.lines, page.zones)
            ],
            "is_article": main_zone == Zone.ARTICLE,
        }
        return {"digest": _page_digest(page), "outline": signature}

    keyed_pages = pages.select(
        extract_host("url").alias("host"), extract_path("url").alias("path"), "html"
    )
    return with_computed_columns(
        keyed_pages.dropna(subset="host"),
        "html",
        lambda batch: [
            compute_signature(parse_page(html)) for html in batch.to_pylist()
        ],
        "digest string, outline struct<hashes array<long>, lengths array<int>, is_article boolean>",
    ).drop("html")


def _with_neighbours(signatures: DataFrame) -> DataFrame:
    """Add ``paired``, each distinct page's signature together with its neighbours' line hashes.

    Each host is split into chunks, and pages near a boundary are replicated to the adjacent chunk.
    """
    deduplicated = first_per_key(signatures, ["host", "digest"], ["path"])
    numbered = with_row_number(deduplicated, ["host"], ["path", "digest"], "number")
    row_number = F.col("number")
    first_chunk, own_chunk, last_chunk = (
        F.floor((row_number + offset) / PAGES_PER_CHUNK)
        for offset in (-NEIGHBOUR_WINDOW, 0, NEIGHBOUR_WINDOW)
    )
    replicated = numbered.withColumn(
        "run", F.explode(F.sequence(first_chunk, last_chunk))
    )
    window = Window.partitionBy("host", "run").orderBy("number")
    offsets = [
        sign * distance
        for distance in range(1, NEIGHBOUR_WINDOW + 1)
        for sign in (-1, 1)
    ]
    neighbours = F.array(
        *(F.lead("outline.hashes", offset).over(window) for offset in offsets)
    )
    paired = F.struct("outline.*", neighbours.alias("neighbours"))
    return replicated.withColumn("paired", paired).filter(F.col("run") == own_chunk)


def _find_shared_lines(batch: pa.StructArray) -> dict:
    return {"shared": [_shared_line_indices(**paired) for paired in batch.to_pylist()]}


def _shared_line_indices(
    hashes: list[int],
    lengths: list[int],
    is_article: bool,
    neighbours: list[list[int] | None],
) -> list[int]:
    """Return the indices, within the page's main lines, of lines shared by enough neighbours."""
    alignments = [
        lcs_indices(hashes, neighbour) for neighbour in neighbours if neighbour
    ]
    overlap_limit = DUPLICATE_OVERLAP_THRESHOLD * sum(lengths)
    alignments = [
        matches
        for matches in alignments
        if sum(lengths[idx] for idx in matches) < overlap_limit
    ]
    alignments = alignments if is_article else alignments[:MAX_NEIGHBOURS]
    match_counts = Counter(idx for matches in alignments for idx in matches)
    min_matches = (
        max(MIN_ARTICLE_MATCHES, len(alignments))
        if is_article
        else max(1, len(alignments) / 2)
    )
    main_line_indices = (idx for idx, length in enumerate(lengths) if length)
    return [
        position
        for position, idx in enumerate(main_line_indices)
        if match_counts[idx] >= min_matches
    ]


def _extract_main_lines(batch: pa.Array) -> list[dict]:
    pages = map(parse_page, batch.to_pylist())
    return [
        {"digest": _page_digest(page), "lines": page.main_lines()} for page in pages
    ]


def _page_digest(page: Page) -> str:
    return xxh3_128_hexdigest(bytes(page.zones) + "\n".join(page.lines).encode())
