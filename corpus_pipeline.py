"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but the last
preserve the input columns, regardless of their names. Nulls in columns other than ``doc_id`` and ``text`` pass through,
long texts are never truncated, and empty input produces empty output.
"""

import argparse
import logging
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, max_by, struct, to_json, when

from halfstar.llm.encoding import Encoder, get_vocabulary_path
from halfstar.llm.language_id import LanguageIdentifier
from halfstar.llm.near_duplicates import JaccardJoin
from halfstar.llm.packing import pack_documents
from halfstar.llm.phrase_index import PhraseIndex
from halfstar.llm.queries import BYTE_VOCABULARY, read_table
from halfstar.llm.surrogates import MissingKeyError, Pseudonymizer, get_secret_key
from halfstar.operators.lookup import split_by_possible_match, sized
from halfstar.session import build_session
from halfstar.sources.scratch import ScratchFolder, materialize, scratch_scope
from halfstar.sources.tables import StoredTable

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop rows whose text matches no known language.

    Null texts and texts with no letters are dropped. The filter ignores a row's own ``lang`` and ``doc_id``, so
    duplicate rows get the same result. If no labelled text contains a letter, log a warning and keep all rows.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.models.n_languages:
        log.warning(
            "no document has both a lang and a letter, so none is dropped for its language"
        )
        return docs
    predictions = identifier.predict(
        docs.select(struct("*").alias("document"), "text"), keep=["document"]
    )
    return predictions.where(~col("rejected")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each connected component of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 0.8 on five-word shingles. Texts with no words never match and
    are kept. Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is kept, with
    ties broken by the greatest JSON representation.
    """
    valid_docs = docs.dropna(subset="doc_id")
    scratch = ScratchFolder(spark)
    with scratch_scope(spark):
        components = JaccardJoin(docs, shingle_words=5, threshold=0.8).components()
        ids_to_drop = scratch.store(
            components.where("doc_id != component_id").select("doc_id")
        )
    duplicate_ids = scratch.store(
        valid_docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return _exclude_doc_ids(valid_docs, ids_to_drop)
    duplicates = valid_docs.join(sized(duplicate_ids), "doc_id", "semi").select(
        struct(valid_docs["*"]).alias("row")
    )
    deduped = duplicates.groupBy("row.doc_id").agg(
        max_by("row", struct("row.text", to_json("row"))).alias("row")
    )
    return _exclude_doc_ids(
        _exclude_doc_ids(valid_docs, duplicate_ids).union(deduped.select("row.*")),
        ids_to_drop,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Rows with a null id cannot be checked and are dropped. Rows with the same id are kept
    or dropped together, based on the text that sorts last.
    """
    scratch = ScratchFolder(spark)
    overlap = (
        PhraseIndex(spark, scratch)
        .build(docs)
        .search(read_table(spark, sf_dir, "benchmark"), window=10)
    )
    contaminated_ids = materialize(overlap.select("doc_id").distinct())
    scratch.discard()
    return _exclude_doc_ids(docs.dropna(subset="doc_id"), contaminated_ids)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values, and recompute ``n_chars`` for the modified texts.

    All rows are kept, including duplicates. Texts with no such data, including null and empty texts, are unchanged. If
    no key is configured, a random one is generated, so the surrogates are not reproducible across runs.
    """
    try:
        key = get_secret_key(spark)
    except MissingKeyError as error:
        log.warning("%s; using a random one, which cannot be repeated", error)
        key = secrets.token_bytes()
    wrapped = docs.select(
        struct("*").withField("text", lit("")).alias("document"), "text"
    )
    pseudonymized = Pseudonymizer(wrapped, key).rewrite(keep=["document"])
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_entities") > 0, length("text")).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return pseudonymized.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 token ids. See ``pack_documents`` for edge cases."""
    encoder = Encoder(spark, get_vocabulary_path(BYTE_VOCABULARY), transient=True)
    (eos_id,) = encoder.vocabulary().encode("<|endoftext|>")
    return pack_documents(docs, encoder, eos_id, capacity=1024, pad_id=eos_id)


def _exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``. Only candidate matches go through the anti join."""
    candidates, unmatched = split_by_possible_match(docs, ids, "doc_id")
    return unmatched.union(
        candidates.join(sized(ids), candidates["doc_id"] == ids["doc_id"], "anti")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to Parquet and deleted once the next stage completes."""
    docs = read_table(spark, sf_dir)
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchFolder(spark)
        with scratch_scope(spark):
            docs = scratch.store(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data",
        metavar="DATA",
        help="a folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument("output", metavar="OUTPUT")
    args = parser.parse_args(argv)
    spark = build_session()
    StoredTable(spark, args.output).replace(run(spark, args.data))


if __name__ == "__main__":
    main()
