import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lintel.llm.jobs import WORD_TOKENIZER, export_token_ids
from lintel.llm.pieces import resolve_tokenizer_path
from lintel.llm.token_files import (
    decode_integers,
    encode_integers,
    read_token_files,
    write_token_files,
)
from lintel.sources import files
from lintel.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, hypothesis_settings


@hypothesis_settings
@given(
    st.lists(st.integers(0, 32).flatmap(lambda n_bits: st.integers(0, 2**n_bits - 1)))
)
def test_integers_of_all_bit_widths_round_trip(values):
    assert (
        decode_integers(
            encode_integers(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_control_bytes_precede_data_bytes():
    encoded = encode_integers(np.array([1, 0x0203, 0x040506, 0x0708090A, 0x0100]))
    assert encoded == bytes([0b11100100, 0b00000001]) + bytes(
        [1, 3, 2, 6, 5, 4, 10, 9, 8, 7, 0, 1, 0, 0, 0]
    )


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [(WORD_TOKENIZER, True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, small_chunks, as_if_large, monkeypatch, name, by_word, end_id
):
    monkeypatch.setattr("lintel.llm.token_files.MAX_CACHE_BYTES", 2_000)
    rows = [*EDGE_CASE_ROWS, (8, "a \x01 word that is the marker")]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(name),
        end_id,
        by_word,
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        (i, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for i, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.token_ids, "<u4"))) for row in stored_rows
    ) == Counter(expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        (i for i, _ in rows), key=lambda i: (i is None, i or 0)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    token_counts = Counter(token for _, ids in expected for token in ids)
    ids_by_rank = files.read_json(spark, str(next(tmp_path.rglob("ids_by_rank.json"))))
    assert ids_by_rank == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_job_matches_library_ignores_orphan_files_and_detects_corruption(
    spark, small_tables, tmp_path
):
    report_df = export_token_ids(spark, small_tables, str(tmp_path / "with a blank"))
    shard_path = next(tmp_path.rglob("*.tok"))
    shard_path.with_name("000000-of-a-lost-attempt.tok").write_bytes(
        shard_path.read_bytes()[:100]
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = []
    start = 0
    for row in read_table(spark, small_tables, "documents").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, report_df.collect())) == expected

    shard_path.write_bytes(shard_path.read_bytes()[::-1])
    with pytest.raises(PythonException, match="is damaged"):
        report_df.collect()
