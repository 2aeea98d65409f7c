import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from lintel.llm.byte_bpe import (
    MAX_QUERY_PIECE_BYTES,
    decode_tokens,
    encode_texts,
    round_trip,
)
from lintel.llm.jobs import check_byte_bpe
from lintel.llm.packed import PackedCharacters, to_list
from lintel.llm.pieces import PIECE_PATTERN, split_pieces, find_piece_boundaries
from lintel.sources.tables import create_local_dataframe, read_table
from tests.helpers import get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    hypothesis_settings,
    packed,
    collect_row_counts,
    edge_case_texts,
)

TOKEN_IDS_SCHEMA = "doc_id bigint, token_ids binary"


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@hypothesis_settings
@given(st.lists(edge_case_texts | st.text(max_size=10), min_size=1, max_size=6))
def test_vectorized_split_matches_regex(texts):
    characters = PackedCharacters.of(packed(texts))
    pieces = split_pieces(packed(texts), characters, find_piece_boundaries(characters))
    for index, text in enumerate(texts):
        text_pieces = to_list(pieces.values)[
            pieces.bounds[index] : pieces.bounds[index + 1]
        ]
        assert [piece.decode() for piece in text_pieces] == regex.findall(
            PIECE_PATTERN, text
        )


def test_token_ids_match_library_and_decode_to_original_text(
    spark, ranks_path, library_bpe, monkeypatch
):
    monkeypatch.setattr("lintel.llm.byte_bpe.IDS_PER_QUERY", 5_000)
    rng = random.Random(2)
    sizes = [*range(1, 40), MAX_QUERY_PIECE_BYTES, MAX_QUERY_PIECE_BYTES + 1, 5_000]
    alphabets = ("a", "ab", "etaoins", "=-", " \n's中😀")
    texts = [
        "".join(rng.choices(alphabet, k=n)) for n in sizes for alphabet in alphabets
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    encoded_df = encode_texts(documents(spark, rows), ranks_path)
    expected = [
        (doc_id, library_bpe.encode_ordinary(text or "")) for doc_id, text in rows
    ]
    assert collect_row_counts(encoded_df, "*") == Counter(
        (doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected
    )
    assert "Exchange" not in get_physical_plan(encoded_df)

    token_ids_df = create_local_dataframe(
        spark,
        [(doc_id, pack_token_ids(ids)) for doc_id, ids in expected] + [(0, None)],
        TOKEN_IDS_SCHEMA,
    )
    assert collect_row_counts(decode_tokens(token_ids_df, ranks_path), "*") == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in [*rows, (0, None)]
    )


def test_decode_rejects_unknown_token_ids(spark, ranks_path):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_tokens(
            create_local_dataframe(
                spark, [(1, pack_token_ids([5, 2**32 - 1]))], TOKEN_IDS_SCHEMA
            ),
            ranks_path,
        ).collect()


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_round_trip_handles_empty_input_and_null_text(spark, ranks_path, rows):
    assert collect_row_counts(
        round_trip(documents(spark, rows), ranks_path), "*"
    ) == Counter((i, 0, b"", b"") for i, _ in rows)


def test_job_reports_digests(spark, small_tables, library_bpe):
    expected = Counter()
    for row in read_table(spark, small_tables, "documents").collect():
        ids = library_bpe.encode_ordinary(row.text)
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(ids), row.text.encode())
        ]
        expected[row.doc_id, len(ids), *digests] += 1
    assert collect_row_counts(check_byte_bpe(spark, small_tables), "*") == expected
