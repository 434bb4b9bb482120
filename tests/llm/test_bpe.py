"""Test byte-level BPE against the tokenizers library and the lexicon transducer against a dict."""

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventmill.llm import bpe
from eventmill.llm.lexicon import Lexicon
from eventmill.llm.queries import TOKENIZER_FILE, document_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_numbered_documents,
    generate_text,
)
from tests.support import collect_records

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aéß中1٣.!'\x00",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
characters = st.characters(exclude_categories=["Cs"]) | st.from_regex(
    bpe.POST_UNICODE_16_PATTERN, fullmatch=True
)
texts = st.lists(st.sampled_from(TEXT_FRAGMENTS) | characters).map("".join)


def tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(spark, vocabulary):
    return bpe.compile_encoder(
        create_numbered_documents(
            spark, [generate_text(1, 500), " ".join(TEXT_FRAGMENTS)] * 2
        ),
        vocabulary,
    )


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=150)
@given(st.lists(texts, min_size=1, max_size=4))
@example(["\U000323b0's \u088f'll", "a <|endoftext|> \n b"])
def test_encode_matches_reference_tokenizer_and_round_trips(encoder, library, batch):
    ids = encoder.encode(pa.array(batch))
    assert ids.to_pylist() == [expected_ids(library, text) for text in batch]
    assert encoder.vocabulary.decode(ids).to_pylist() == batch


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 60_000)))
def test_decode_matches_reference_tokenizer(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False), ""]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=4), st.lists(st.integers(0, 2), max_size=3)
    ),
    texts,
)
def test_lexicon_lookup_matches_only_compiled_entries(entries, random_text):
    lexicon = Lexicon.compile({word.encode(): ids for word, ids in entries.items()})
    lookup_words = [
        random_text,
        *(variant for word in entries for variant in (word, word[:-1], word + "a")),
    ]
    is_known, ids = lexicon.look_up(pa.array(lookup_words))
    assert is_known.tolist() == [word in entries for word in lookup_words]
    assert ids.to_pylist() == [entries.get(word, []) for word in lookup_words]


def test_memory_mapped_lexicon_shares_suffix_states(tmp_path):
    entries = {
        b"walking": [1, 9],
        b"talking": [2, 9],
        b"walked": [1, 8],
        b"talked": [2, 8],
    }
    (tmp_path / "lexicon").write_bytes(Lexicon.compile(entries).to_bytes())
    lexicon = Lexicon.open(str(tmp_path / "lexicon"))
    # The start state, four states for "alk", two for "ing", one for "ed", the final state and sink.
    assert lexicon.states == 10
    assert lexicon.look_up(pa.array(["talked", "walking"]))[1].to_pylist() == [
        [2, 8],
        [1, 9],
    ]


def test_document_tokens_returns_count_and_hashes_per_document(
    spark, typical_data, corpus, library
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows_by_id = {
        row.pop("doc_id"): row
        for row in collect_records(document_tokens(spark, typical_data))
    }
    for doc_id, text in collect_by_id(corpus, "text").items():
        ids = expected_ids(library, text)
        assert [*rows_by_id[doc_id].values()] == [
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(text),
        ]


def test_encodes_and_decodes_edge_case_rows(odd_docs, vocabulary, library):
    encoded_df = bpe.encode(
        odd_docs, bpe.compile_encoder(odd_docs, vocabulary, max_words=300)
    )
    rows = collect_records(bpe.decode(encoded_df, vocabulary))
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row["token_ids"] == expected_ids(library, row["text"])
        assert row["decoded"] == (row["text"] or "")


def test_encoder_compiled_from_empty_input_still_encodes(no_docs, vocabulary, library):
    encoder = bpe.compile_encoder(no_docs, vocabulary)
    assert bpe.encode(no_docs, encoder).collect() == []
    assert encoder.encode(pa.array(["so be it"])).to_pylist() == [
        expected_ids(library, "so be it")
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(tokenizer_path("word_bpe_49k.json"))
