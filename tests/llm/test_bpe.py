"""Test BPE encoding and decoding against the tokenizers library."""

import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropledger.errors import InputError
from cropledger.llm import bpe, jobs
from cropledger.llm.vocabulary import load_vocabulary
from tests.llm.support import documents, library_ids, library_tokenizer, read_documents
from tests.support import collect_rows

TEXT_FRAGMENTS = [
    *"aas  \n\t'1!=é漢😀\0\x1c\x85\xa0Ᲊ՘",
    "ll",
    "re",
    "'t",
    "<|endoftext|>",
]
TEXTS = st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=20))
def test_encode_matches_library(texts):
    encoded = bpe.encode(pa.array(texts, pa.string()), load_vocabulary())
    assert encoded.to_pylist() == list(map(library_ids, texts))


def test_encode_handles_long_runs_full_vocabulary_and_text_boundaries():
    vocabulary = load_vocabulary()
    tokens = [
        token.decode(errors="ignore") for token in vocabulary.spellings.to_pylist()
    ]
    boundary_texts = ["<|endof", "text|>", "it'", "s", "a ", "b"]
    texts = [
        "a" * 5001,
        "=" * 999,
        " " * 100,
        *boundary_texts,
        "".join(tokens),
        "word " * 200_000,
    ]
    assert bpe.encode(pa.array(texts), vocabulary).to_pylist() == list(
        map(library_ids, texts)
    )


def test_decode_matches_library():
    rng = random.Random(0)
    id_lists = [
        rng.choices(range(rng.choice((256, 50_300))), k=i % 9) for i in range(2000)
    ]
    decoded = bpe.decode(
        pa.array([*id_lists, None], pa.list_(pa.int32())), load_vocabulary()
    )
    expected = library_tokenizer().decode_batch(id_lists, skip_special_tokens=False)
    assert decoded.to_pylist() == [*expected, ""]


def test_job_digests_match_library(spark, corpus_dir):
    def build_expected_row(doc_id, text):
        ids = library_ids(text)
        hash_inputs = ",".join(map(str, ids)), text or ""
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [build_expected_row(*row) for row in read_documents(corpus_dir)]
    assert sorted(collect_rows(jobs.tokenize_documents(spark, corpus_dir))) == sorted(
        expected
    )


def test_round_trip_handles_duplicate_rows_and_conflicting_columns(spark):
    vocabulary = load_vocabulary()
    docs_df = documents(
        spark, [(1, "é x"), (1, "é x"), (None, None)], "IDS decoded a.b"
    )
    result_df = bpe.with_decoded_text(
        bpe.with_token_ids(docs_df, vocabulary), vocabulary
    )
    assert result_df.columns == ["doc_id", "text", "a.b", "ids", "decoded"]
    assert sorted(row.decoded for row in result_df.collect()) == ["", "é x", "é x"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="byte-level"):
        load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
