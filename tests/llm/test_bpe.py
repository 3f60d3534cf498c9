from __future__ import annotations

import hashlib
import os
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastegrid.llm import queries
from tastegrid.llm.bpe import Codec, encode_texts, find_frequent_words
from tastegrid.llm.byte_bpe import ByteBpe, WordSplitter
from tastegrid.llm.lexicon import Lexicon, compile_lexicon
from tests.llm.support import documents, given, make_edge_case_rows
from tests.support import assert_same_rows, get_test_data_dir

TOKENIZER = queries.load_default_tokenizer()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
)
FRAGMENTS = [
    *" \n\t'stmdaS1²!é中\0\x1c\x85\xa0😀",
    "  ",
    " the",
    *"re ve ll <|endoftext|> <|endof text|>".split(),
]


def expected_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def build_lexicon(directory, entries: dict[bytes, list[int]]) -> Lexicon:
    (directory / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(directory / "lexicon"))


@pytest.fixture(scope="module")
def check_texts(tmp_path_factory):
    entries = {
        word.encode(): expected_ids(word)
        for word in ["<|endoftext|>", " the", " there", "'s", "res", "ares"]
    }
    lexicon = build_lexicon(tmp_path_factory.mktemp("lexicon"), entries)
    splitter = WordSplitter(TOKENIZER)

    def check(texts: list[str]) -> None:
        ids = encode_texts(
            pa.array(["sliced off", *texts]).slice(1), splitter, lexicon, TOKENIZER
        )
        assert ids.to_pylist() == list(map(expected_ids, texts))
        assert TOKENIZER.spell(ids).to_pylist() == texts

    return check


@settings(max_examples=400, deadline=None, database=None)
@for_all(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=8,
    )
)
def test_encoding_matches_reference_and_round_trips(check_texts, texts):
    check_texts(texts)


def test_encodes_very_long_words(check_texts):
    rng = random.Random(0)
    check_texts(
        [
            "a" * 5001,
            " " * 3000 + "x",
            "=" * 49,
            "".join(rng.choices("etaoinshré中", k=20_000)),
            "ab" * 24,
        ]
    )


def test_pre_tokenization_matches_reference_for_all_code_points():
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    words, _ = WordSplitter(TOKENIZER).split(pa.array([text]))
    spans = REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
    assert words.to_pylist() == [text[start:end].encode() for _, (start, end) in spans]


def test_decoding_random_ids_matches_reference():
    rng = random.Random(0)
    sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(rng.randrange(8))]
        for _ in range(500)
    ]
    decoded = TOKENIZER.spell(
        pa.array([*sequences, None, [None, -1, 50256]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [
        *(
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
            for ids in sequences
        ),
        "",
        "<|endoftext|>",
    ]


def test_lexicon_shares_suffixes_and_rejects_unknown_words(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"chalk": 3}
    suffixes = {b"": [], b"s": [7], b"ed": [8, 9]}
    entries = {
        stem + suffix: [stem_id, *suffix_ids]
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    lexicon = build_lexicon(tmp_path, entries)
    # Expected states: the root, "c", the four positions around "alk", "e", the complete word, and the end state.
    assert lexicon.n_states == 9
    words = [*entries, b"wal", b"walke", b"walkeds", b"halk", b"", b"\xff"]
    is_known, word_indices, ids = lexicon.look_up(pa.array(words))
    assert {
        word: ids[word_indices == index].tolist()
        for index, word in enumerate(words)
        if is_known[index]
    } == entries


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_frequent_words_are_ordered_by_count_then_bytes(spark):
    docs = documents(spark, [(1, "x c c c b a"), (2, "y a b once"), (3, None)])
    assert find_frequent_words(docs, TOKENIZER, 2) == [b" c", b" a"]


def test_edge_case_rows_round_trip(spark):
    rows = [*make_edge_case_rows(0), (50, "it's <|endoftext|> done")]
    docs = documents(spark, rows)
    codec = Codec.compile(spark, TOKENIZER, find_frequent_words(docs, TOKENIZER, 100))
    actual = docs.withColumn("ids", codec.encode("text")).select(
        "doc_id", "ids", codec.decode("ids")
    )
    assert_same_rows(
        actual, [(row[0], expected_ids(row[1]), row[1] or "") for row in rows]
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert not empty_df.select(
        queries.build_default_codec(empty_df).encode("text")
    ).collect()


def test_query_digests_match_reference(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (row["doc_id"], expected_ids(row["text"]), row["text"])
        for row in given("documents").to_pylist()
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(
        queries.encode_and_decode(spark, get_test_data_dir("sf0.001")), expected
    )
