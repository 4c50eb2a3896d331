"""The documents and email address in these tests are synthetic."""

import gc

import numpy as np
import pytest
from pyspark.sql.functions import create_map, inline, length, lit

import corpus_pipeline
from halfstar.llm.corpus import map_each_batch
from halfstar.llm.encoding import PieceCache
from halfstar.llm.surrogates import KEY_VARIABLE
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import StoredTable
from tests.comparison import collect_sorted_rows
from tests.llm.samples import make_docs_df, make_edge_case_rows, generate_text
from tests.samples import write_parquet

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 120, lang), lang)
    for doc_id, lang in enumerate(["north", "south"] * 60, 100)
]
DIRTY_DOCS = [
    (300, "we would much rather be writing in quite another language today " * 9, None),
    (301, CLEAN_DOCS[0][1], "north"),
    (302, f"{CLEAN_DOCS[1][1]} mari", "south"),
    (303, f"{generate_text(303, 80)} {BENCHMARK_ITEM}", "north"),
    (304, f"{generate_text(304, 300)} ha@example.org", None),
]


@pytest.fixture
def folder(tmp_path):
    write_parquet(
        tmp_path / "benchmark.parquet",
        [(1, BENCHMARK_ITEM), (2, None)],
        "item_id bigint, text string",
    )
    return tmp_path


def test_each_stage_affects_expected_rows_and_preserves_schema(spark, folder, encoder):
    docs_df = make_docs_df(
        spark, CLEAN_DOCS + DIRTY_DOCS + make_edge_case_rows()
    ).withColumn("n_chars", length("text").cast("long"))
    expected_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(folder)))
        ids_by_stage.append([row.doc_id for row in docs_df.collect()])
        assert docs_df.dtypes == expected_dtypes

    language_filtered, deduplicated, decontaminated, pseudonymized = map(
        set, ids_by_stage
    )
    assert not language_filtered & {1, 2, 3, 6, 300} and language_filtered >= {
        row[0] for row in CLEAN_DOCS + DIRTY_DOCS[1:]
    }
    assert language_filtered - deduplicated == {
        None,
        5,
        7,
        301,
        302,
        2**63 - 1,
    } and len(ids_by_stage[1]) == len(deduplicated)
    assert deduplicated - decontaminated == {303} and decontaminated == pseudonymized
    texts = {
        row.doc_id: row.text
        for row in docs_df.where("n_chars = length(text) AND rank = 'extra'").collect()
    }
    assert (
        texts.keys() == pseudonymized
        and "@" in texts[304]
        and "example" not in texts[304]
        and texts[100] == CLEAN_DOCS[0][1]
    )

    tokenizer, packed = encoder.vocabulary().tokenizer, {}
    for sequence in corpus_pipeline.pack_sequences(
        spark, docs_df, str(folder)
    ).collect():
        ids = np.frombuffer(sequence.input_ids, "<u4").tolist()
        packed |= {
            (piece.doc_id, piece.start): ids[piece.offset : piece.offset + piece.length]
            for piece in sequence.pieces
        }
    decoded = tokenizer.decode(
        [token for key in sorted(packed) for token in packed[key]],
        skip_special_tokens=False,
    )
    assert decoded == "".join(
        f"{texts[doc_id]}<|endoftext|>" for doc_id in sorted(texts)
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_contaminated, corpus_pipeline.replace_personal_data]
)
def test_downstream_stages_handle_unfiltered_rows(spark, odd_docs, folder, stage):
    result_df = (
        stage(spark, odd_docs, str(folder))
        .select("doc_id", "text", "lang")
        .dropna(subset="doc_id")
    )
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        (row for row in make_edge_case_rows() if row[0] is not None), key=repr
    )


def test_language_filter_warns_and_keeps_all_rows_when_lang_is_all_null(
    spark, odd_docs, folder, caplog
):
    docs_df = odd_docs.withColumn("lang", lit(None).cast("string"))
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, str(folder))
    ) == collect_sorted_rows(docs_df)
    assert "none is dropped" in caplog.text


def test_deduplication_keeps_max_row_when_id_and_text_tie(spark, folder):
    rows = [
        (1, "same", "b"),
        (1, "same", "c"),
        (1, "same", "a"),
        (1, "less", "d"),
        (2, "other", None),
    ]
    docs_df = make_docs_df(spark, rows).select(
        "lang", "doc_id", "text", create_map("rank", "doc_id").alias("row")
    )
    actual = (
        corpus_pipeline.drop_near_duplicates(spark, docs_df, str(folder))
        .sort("doc_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        ("c", 1, "same", {"extra": 1}),
        (None, 2, "other", {"extra": 2}),
    ]


def test_each_run_generates_random_key_when_unset(spark, folder, monkeypatch):
    monkeypatch.delenv(KEY_VARIABLE)
    docs_df = make_docs_df(spark, [(1, "ha@example.org")])
    texts = {
        corpus_pipeline.replace_personal_data(spark, docs_df, str(folder)).first().text
        for _ in range(2)
    }
    assert len(texts - {"ha@example.org"}) == 2


def test_empty_corpus_returns_no_sequences(spark, folder):
    write_parquet(
        folder / "documents.parquet", [], "doc_id bigint, text string, lang string"
    )
    assert corpus_pipeline.run(spark, str(folder)).collect() == []


def test_end_to_end_pipeline_keeps_most_documents(spark, small_dir, tmp_path):
    corpus_pipeline.main([small_dir, str(tmp_path)])
    pieces_df = StoredTable(spark, tmp_path).read().select(inline("pieces"))
    assert 160 < pieces_df.select("doc_id").distinct().count() < 190


def test_reused_workers_release_tokenizer_after_packing_stage(
    spark, folder, monkeypatch
):
    def count_tokenizers(_):
        return [[sum(type(obj) is PieceCache for obj in gc.get_objects())]]

    # A unique environment variable forces fresh Python workers that no other test has used.
    monkeypatch.setitem(spark.sparkContext.environment, "WORKER_POOL", str(folder))
    assert corpus_pipeline.pack_sequences(
        spark, make_docs_df(spark, CLEAN_DOCS), str(folder)
    ).collect()
    assert set(
        collect_sorted_rows(
            map_each_batch(spark.range(8, numPartitions=8), count_tokenizers, "n long")
        )
    ) == {(0,)}
