import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from halfstar.errors import MissingOutputError
from halfstar.llm.encoding import get_vocabulary_path
from halfstar.llm.queries import WORD_VOCABULARY, stored_token_ids
from halfstar.llm.token_store import ROWS_PER_INDEX_ENTRY, TokenStore
from halfstar.session import setting
from tests.comparison import collect_sorted_rows, count_input_rows
from tests.llm.samples import make_docs_df, make_edge_case_rows, read_rows, texts_by_id


def expected_rows(rows, tokenizer, end_id):
    texts = texts_by_id(rows)
    token_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids + [end_id]
        for text in texts.values()
    ]
    return list(
        zip(
            texts,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_ids,
        )
    )


def test_edge_case_rows_round_trip_and_are_stored_in_order(
    spark, odd_docs, encoder, tmp_path
):
    TokenStore(spark, tmp_path).write(odd_docs, encoder, end_id=7, shards=3)
    assert collect_sorted_rows(TokenStore(spark, tmp_path).read()) == expected_rows(
        make_edge_case_rows(), encoder.vocabulary().tokenizer, 7
    )
    shards = [
        orc.read_table(path)["doc_id"].to_pylist()
        for path in sorted(tmp_path.glob("*/*.orc"))
    ]
    assert len(shards) == 3 and sum(shards, []) == list(
        texts_by_id(make_edge_case_rows())
    )


def test_missing_store_raises_and_empty_input_writes_empty_store(
    spark, no_docs, encoder, tmp_path
):
    with pytest.raises(MissingOutputError):
        TokenStore(spark, tmp_path).read()
    assert (
        TokenStore(spark, tmp_path).write(no_docs, encoder, end_id=1).read().collect()
        == []
    )


def test_stripes_are_read_in_parallel_and_lookups_prune_row_groups(
    spark, encoder, tmp_path
):
    docs_df = spark.range(20_000, numPartitions=1).selectExpr(
        "2 * id AS doc_id", "md5(string(id)) AS text"
    )
    store = TokenStore(spark, tmp_path).write(
        docs_df, encoder, end_id=1, shards=1, stripe_bytes=1 << 17
    )
    (shard,) = map(orc.ORCFile, tmp_path.glob("*/*.orc"))
    assert shard.nstripes > 1 and (shard.file_version, shard.row_index_stride) == (
        "0.12",
        ROWS_PER_INDEX_ENTRY,
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "64k"):
        assert store.read().selectExpr("spark_partition_id()").distinct().count() > 1

    assert [row.doc_id for row in store.fetch([20_002, 20_003]).collect()] == [20_002]
    assert (
        0
        < count_input_rows(spark, store.fetch([20_002]).collect)
        <= ROWS_PER_INDEX_ENTRY
    )
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_input_rows(spark, store.fetch([20_003]).collect) == 0


def test_query_returns_checksums_of_stored_token_ids(spark, small_dir):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(WORD_VOCABULARY)))
    expected = expected_rows(
        read_rows(small_dir, "documents", "doc_id", "text"), tokenizer, 1
    )
    assert collect_sorted_rows(stored_token_ids(spark, small_dir)) == [
        (*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in expected
    ]


def test_shard_count_scales_with_corpus_size(spark, encoder, tmp_path, monkeypatch):
    docs_df = make_docs_df(spark, [(doc_id, "x" * 36) for doc_id in range(200)])
    TokenStore(spark, tmp_path / "one").write(docs_df, encoder, end_id=1)
    monkeypatch.setattr("halfstar.llm.token_store.SHARD_BYTES", 1000)
    TokenStore(spark, tmp_path / "many").write(docs_df, encoder, end_id=1)
    assert [
        len(list(tmp_path.glob(f"{name}/*/*.orc"))) for name in ("one", "many")
    ] == [1, 20]
