"""Jobs that process a corpus stored in the ``documents``, ``pages`` and ``labels`` tables.

Each job returns its full result. If ``out_dir`` is set, the job also writes the result there under
its own name, along with any additional tables listed in its docstring.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.llm import grading, language, rules
from cropledger.llm.bpe import with_round_trip
from cropledger.llm.copies import DedupIndex
from cropledger.llm.corpus import read_corpus_table, text_or_empty
from cropledger.llm.derivatives import derive_records
from cropledger.llm.extraction import with_main_text
from cropledger.llm.language_model import LanguageModel
from cropledger.llm.near_copies import near_duplicate_groups
from cropledger.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from cropledger.llm.repeats import WINDOW_BYTES, remove_duplicate_substrings
from cropledger.llm.vocabulary import load_vocabulary
from cropledger.llm.warc_files import read_warc, write_warc
from cropledger.operators.keyed import first_per_key
from cropledger.sources.scratch import materialize
from cropledger.sources.store import Store
from cropledger.sources.tables import has_table, require_columns


def identify_languages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Identify the language of every document and page from its text and source metadata.

    The text model is trained on the documents that have a ``lang``. Pages also use their declared
    language, public suffix and host; documents use ``source`` as the host. Each output row has
    either a ``doc_id`` or a ``page_id``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    model = LanguageModel.fit(require_columns(docs, ("lang", "source"), "documents"))
    null_id = F.lit(None).cast("bigint")
    evidence = language.with_text_evidence(docs, model, F.col("source"))
    evidence = evidence.select(
        "doc_id", null_id.alias("page_id"), *language.EVIDENCE_COLUMNS
    )
    if has_table(spark, data_dir, "pages"):
        pages = language.with_page_evidence(
            read_corpus_table(spark, data_dir, "pages"), model
        )
        evidence = evidence.union(
            pages.select(null_id, "page_id", *language.EVIDENCE_COLUMNS)
        )
    result = language.identify_languages(evidence, model.languages).select(
        "doc_id", "page_id", "lang", "confidence", "text_lang", "declared_lang", "host"
    )
    return _write_outputs(out_dir, identify_languages=result)


def extract_main_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each page's main text, removing boilerplate found via markup or related pages."""
    extracted = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    result = extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")
    return _write_outputs(out_dir, extract_main_text=result)


def remove_repeated_passages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    width: int = WINDOW_BYTES,
) -> DataFrame:
    """Remove duplicate substrings of at least ``width`` bytes, keeping the first occurrence.

    Each row has the document's size in bytes, the number of bytes removed, the removed spans and a
    hash of the remaining text. The remaining text is written to ``cleaned_texts``.
    """
    cleaned = remove_duplicate_substrings(_read_document_texts(spark, data_dir), width)
    cleaned = cleaned.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    )
    result = _write_outputs(out_dir, cleaned_texts=cleaned.drop("text")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "spans",
    )
    return _write_outputs(out_dir, remove_repeated_passages=result)


def group_near_copies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group near-duplicates (75% five-word shingle overlap) and keep the lowest id per group."""
    groups = near_duplicate_groups(_read_document_texts(spark, data_dir))
    result = groups.select("doc_id", "n_shingles", "component_id", "kept", "group_size")
    return _write_outputs(out_dir, group_near_copies=result)


def tokenize_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer: str | None = None,
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of both outputs.

    The token ids are written to ``token_ids``.
    """
    tokenized = with_round_trip(
        _read_document_texts(spark, data_dir), load_vocabulary(tokenizer)
    )
    tokenized = tokenized.select(
        "doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )
    result = _write_outputs(out_dir, token_ids=tokenized).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        "decoded_sha256",
    )
    return _write_outputs(out_dir, tokenize_documents=result)


def apply_quality_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    policy: str = rules.STANDARD_POLICY.version,
) -> DataFrame:
    """Compute quality metrics once per document, record failed rules and apply ``policy``.

    Also writes ``rule_ablations``: what each policy would keep with each rule toggled.
    """
    quality_policy = rules.policy_named(policy)
    metrics = materialize(
        rules.with_quality_metrics(_read_document_texts(spark, data_dir)).drop("text")
    )
    evaluated = rules.apply_quality_policy(metrics, quality_policy).withColumn(
        "base_failed", rules.BASE_POLICY.rejects()
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    leading_cols = ("doc_id", *count_cols, "base_failed", "kept")
    result = evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)
    ablations = rules.rule_ablations(metrics)
    return _write_outputs(out_dir, apply_quality_rules=result, rule_ablations=ablations)


def grade_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training_rows: int = grading.TRAINING_ROWS,
    least_probability: float = 0.5,
) -> DataFrame:
    """Classify documents as junk (0), toxic (1) or clean (2), and keep those likely to be clean.

    The model is trained on a seeded sample of at most ``training_rows`` labelled documents.
    """
    docs = _read_document_texts(spark, data_dir)
    ratings = grading.ratings_from_labels(read_corpus_table(spark, data_dir, "labels"))
    model = grading.fit_grader(docs, ratings, training_rows=training_rows)
    graded = grading.with_grades(docs, model).drop("text")
    result = graded.withColumn("kept", F.col("tail_probability") >= least_probability)
    return _write_outputs(out_dir, grade_documents=result)


def group_exact_copies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and keep the longest document per group.

    Also saves the index, so later documents can be checked against it via ``DedupIndex.load``.
    """
    index = DedupIndex.build(_read_document_texts(spark, data_dir))
    if out_dir is not None:
        index.save(Store(spark, out_dir))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    result = index.groups().select("doc_id", "keep_id", "group_size", "kept", digest)
    return _write_outputs(out_dir, group_exact_copies=result)


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack tokenized documents into as few sequences as possible, returning one row per chunk.

    The sequences and their token ids are written to ``packed_sequences``.
    """
    chunks = tokenize_and_chunk(
        _read_document_texts(spark, data_dir), load_vocabulary(tokenizer), capacity
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids"))
    if out_dir is None:
        return pack_chunks(chunks.drop("ids"), capacity)
    packed = pack_chunks(chunks, capacity)
    sequences = assemble_sequences(packed)
    return _write_outputs(
        out_dir, pack_documents=packed.drop("ids"), packed_sequences=sequences
    )


def build_archive_derivatives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert a directory of WARC files into WARC files of metadata and plain-text records.

    The result lists every derived record with its location in the new files, plus any errors.
    """
    derived = materialize(derive_records(read_warc(spark, data_dir)))
    store = Store(spark, out_dir)
    locations = write_warc(derived, f"{store.folder}/derivatives/{uuid4().hex}")
    first_locations = first_per_key(locations, ["record_id"], ["file", "offset"])
    manifest = derived.drop("record").join(first_locations, "record_id", "left")
    return store.replace("build_archive_derivatives", manifest)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _write_outputs(out_dir: str | None, **tables: DataFrame) -> DataFrame:
    """Write all tables if ``out_dir`` is set, and return the first one."""
    name, result = next(iter(tables.items()))
    if out_dir is None:
        return result
    store = Store(result.sparkSession, out_dir)
    store.replace_all(**tables)
    return store.read(name)
