from corpus_pipeline import _exclude_doc_ids
from halfstar.operators import lookup
from halfstar.sources.scratch import materialize
from tests.comparison import assert_same_table, count_shuffled_bytes


def documents(spark):
    """Build synthetic documents with 1,280 characters of poorly compressible text each."""
    text_expr = "array_join(transform(sequence(1, 20), n -> sha2(concat(id, ':', n), 256)), '') AS text"
    return materialize(spark.range(2000).selectExpr("id AS doc_id", text_expr))


def test_retained_texts_are_not_shuffled(spark, no_broadcast):
    docs = documents(spark)
    excluded_ids = materialize(spark.range(0, 2000, 20).toDF("doc_id"))
    assert (
        count_shuffled_bytes(
            spark, lambda: materialize(_exclude_doc_ids(docs, excluded_ids))
        )
        < 0.1 * 2000 * 1280
    )


def test_saturated_bloom_filter_false_positives_do_not_drop_rows(spark, monkeypatch):
    monkeypatch.setattr(lookup, "SIEVE_WORDS", 2)
    docs = documents(spark).selectExpr("text", "int(doc_id) AS doc_id")
    excluded_ids = materialize(
        spark.range(0, 2000, 20).union(spark.range(2**40, 2**40 + 1)).toDF("doc_id")
    )
    assert_same_table(
        _exclude_doc_ids(docs, excluded_ids), docs.where("doc_id % 20 != 0")
    )
