"""Pseudonymize PII with synthetic values of the same kind, keeping texts natural and references consistent.

Each entity has a sequence of candidates from its format, ordered by a secret key, so every task derives the same first
surrogate. Spark then checks for collisions across the corpus. An entity whose surrogate is a real value in the corpus,
or is assigned to another entity, retries with its next candidates. Only these exceptions need a lookup when rewriting.

Each word of a name is a separate entity, so relatives still share a family name, different people stay distinct,
and ``Smith, John``, ``J. Smith`` and ``john.smith@`` remain consistent.
"""

from __future__ import annotations

import hmac
import math
import os
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, partial, reduce
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    min_by,
    struct,
)

from halfstar.errors import DataCheckError, HalfstarError
from halfstar.llm.corpus import (
    Columns,
    map_partitions,
    map_each_batch,
    materialize_small,
)
from halfstar.llm.entities import find_mentions
from halfstar.llm.facts import MAX_BROADCAST_BYTES, LookupTable
from halfstar.llm.formats import (
    build_surrogate_format,
    segment_mailbox,
    generate_surrogate_name,
    substitute_letter,
)
from halfstar.llm.names import Mention, doubtful_words, find_ordinary_words
from halfstar.operators.lookup import flag_matches, lookup
from halfstar.sources.scratch import ScratchFolder, get_current_scope, scratch_scope

KEY_SETTING = "spark.halfstar.surrogate.secret"
KEY_VARIABLE = "HALFSTAR_SURROGATE_SECRET"

CANDIDATES_PER_BATCH = 10_000

_ENTITIES_SCHEMA = "entities array<struct<tag: string, kind: string, value: string>>"
_REWRITTEN_SCHEMA = "text string, n_entities long, entities array<struct<kind: string, start: long, end: long>>"


class MissingKeyError(HalfstarError):
    """No secret key was provided. A publicly known default would allow dictionary attacks on the original values."""


def get_secret_key(spark: SparkSession) -> bytes:
    """Read the key from ``spark.halfstar.surrogate.secret``, falling back to ``HALFSTAR_SURROGATE_SECRET``."""
    key = spark.conf.get(KEY_SETTING, None) or os.environ.get(KEY_VARIABLE)
    if not key:
        raise MissingKeyError(
            f"surrogates need a secret key in {KEY_SETTING} or {KEY_VARIABLE}"
        )
    return key.encode()


def entity_tag(key: bytes, kind: str, value: str) -> str:
    """Return an opaque HMAC identifier for an entity. A name has the same tag regardless of its inferred gender."""
    kind = "name" if kind.endswith("_name") else kind
    return f"#{hmac.digest(key, f'tag:{kind}:{value}'.encode(), 'sha256')[:16].hex()}"


def generate_surrogates(
    key: bytes,
    kind: str,
    value: str,
    first_attempt: int = 0,
    names: Mapping[str, str] | None = None,
) -> Iterator[str]:
    """Generate an entity's candidates in canonical form, starting at ``first_attempt``. Infinite for names."""
    if kind.endswith("_name"):
        return (
            generate_surrogate_name(key, kind, value, attempt)
            for attempt in count(first_attempt)
        )
    candidates = build_surrogate_format(key, kind, value, names)
    return (candidates[attempt] for attempt in range(first_attempt, candidates.size))


class Pseudonymizer:
    """Maps each entity in a corpus to a single, unique surrogate.

    Surrogates preserve the original's script, capitalization, separators, checksum validity and given-name gender.
    Only names may change length. No surrogate equals a real value in the corpus, unless real values occupy over half of
    a format's domain and must be reused as surrogates; the last entity may then map to itself. The job fails only if a
    format's domain is exhausted.
    """

    def __init__(
        self, docs: DataFrame, key: bytes, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        if not key:
            raise MissingKeyError("surrogates need a secret key")
        self.docs = docs
        self.key = key
        self.broadcast_bytes = broadcast_bytes

    def rewrite(self, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``keep`` columns, rewritten ``text``, ``n_entities``, and each entity's kind and new span.

        Texts of any length are scanned in full. Texts without PII, including null and empty ones, are unchanged.
        Duplicate rows get identical results regardless of id. Empty input returns no rows, and output columns
        overwrite ``keep`` columns of the same name.
        """
        exceptions = self.exceptions.withColumnRenamed("tag", "key")
        entries = exceptions.unionByName(self._ordinary_words, allowMissingColumns=True)
        lookup_table = LookupTable(
            entries,
            partial(_extract_lookup_keys, self.key),
            _surrogates_by_key,
            self.broadcast_bytes,
        )
        return lookup_table.annotate(
            self.docs, partial(_replace_entities, self.key), _REWRITTEN_SCHEMA, keep
        )

    @cached_property
    def exceptions(self) -> DataFrame:
        """The ``tag`` and ``surrogate`` of each entity whose surrogate a task cannot derive locally.

        These are entities that collided, names with conflicting genders (resolved by majority vote), and email
        addresses that contain a name. Intermediate tables holding real values are deleted before this returns.
        """
        spark, key = self.docs.sparkSession, self.key
        word_lookup = LookupTable(
            self._ordinary_words, doubtful_words, _keys, self.broadcast_bytes
        )
        output_folder = get_current_scope() or ScratchFolder(spark)
        with scratch_scope(spark):
            doc_entities = word_lookup.annotate(
                self.docs, partial(_list_entities, key), _ENTITIES_SCHEMA, keep=[]
            )
            votes = (
                doc_entities.select(inline("entities"))
                .groupBy("tag", "value", "kind")
                .count()
            )
            kind = max_by(
                "kind", struct(col("kind") != "neutral_name", "count", "kind")
            ).alias("kind")
            entities = materialize_small(
                votes.groupBy("tag", "value").agg(
                    kind, (F.count("*") > 1).alias("irregular")
                )
            )

            is_name = col("kind").endswith("_name")
            null_names = lit(None).cast("map<string, string>")
            names = _assign_surrogates(
                entities.where(is_name).withColumn("names", null_names), key
            )
            non_names = _assign_surrogates(
                _with_mailbox_name_surrogates(entities.where(~is_name), names), key
            )
            return output_folder.store(
                names.union(non_names)
                .where("irregular OR attempt > 0")
                .select("tag", "surrogate")
            )

    @cached_property
    def _ordinary_words(self) -> DataFrame:
        return find_ordinary_words(self.docs)


def _assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Resolve collisions and return each entity's ``tag, value, irregular`` and final ``attempt`` and ``surrogate``.

    In each round an entity proposes the first available value among its next candidates, whose number doubles every
    round. If several entities propose the same value, the smallest tag wins and the others resume after that candidate.
    """
    projected = entities.select("tag", "kind", "value", "names", "irregular")
    schema = f"{projected.schema.toDDL()}, format long, room double"
    with_cardinality = materialize_small(
        map_each_batch(projected, partial(_with_format_cardinality, key), schema)
    )
    dense_formats = materialize_small(
        with_cardinality.groupBy("format", "room").count().where("2 * count > room")
    )
    reserved = (
        flag_matches(with_cardinality, dense_formats, ["format"], "trades")
        .where("NOT trades")
        .selectExpr("value AS surrogate")
    )
    pending = with_cardinality.withColumn("attempt", lit(0).cast("long"))
    assignments = []
    exhausted = not dense_formats.where("count > room").isEmpty()
    for width in (1 << iteration for iteration in count()):
        if exhausted:
            raise DataCheckError(
                "the corpus holds so many values of one format that no surrogate is left for some"
            )
        candidates = materialize_small(
            map_partitions(
                pending,
                partial(_generate_candidates, key, width),
                "tag string, drawn long, surrogate string",
            )
        )
        available = candidates.join(reserved, "surrogate", "anti").groupBy("tag")
        proposals = materialize_small(
            available.agg(
                F.min("drawn").alias("drawn"),
                min_by("surrogate", "drawn").alias("claim"),
            )
        )
        accepted = proposals.groupBy(col("claim").alias("surrogate")).agg(
            F.min("tag").alias("tag")
        )
        results = materialize_small(
            pending.join(proposals, "tag", "left").join(accepted, "tag", "left")
        )
        assigned = results.dropna(subset="surrogate")
        assignments.append(
            assigned.selectExpr(
                "tag", "value", "irregular", "drawn AS attempt", "surrogate"
            )
        )
        reserved = reserved.union(assigned.select("surrogate"))
        next_attempt = coalesce(col("drawn") + 1, col("attempt") + width)
        pending = (
            results.where(isnull("surrogate"))
            .withColumn("attempt", next_attempt)
            .select(pending.columns)
        )
        n_pending, exhausted = pending.agg(
            F.count("*"), bool_or(col("attempt") > col("room"))
        ).first()
        if not n_pending:
            return reduce(DataFrame.union, assignments)


def _with_mailbox_name_surrogates(entities: DataFrame, names: DataFrame) -> DataFrame:
    """Attach to each email address the surrogates of the ``names`` that its local part may contain."""
    tokens = materialize_small(
        map_each_batch(
            entities.where("kind = 'email'"),
            _split_mailboxes,
            "tag string, value string",
        )
    )
    matches = (
        lookup(tokens, names.select("value", "surrogate"), ["value"])
        .dropna()
        .groupBy("tag")
    )
    name_maps = matches.agg(
        map_from_entries(collect_list(struct("value", "surrogate"))).alias("names")
    )
    return entities.join(name_maps, "tag", "left").withColumn(
        "irregular", isnotnull("names")
    )


def _distinct_entities(mentions: Sequence[Mention]) -> dict[tuple[str, str], None]:
    parts = (part for mention in mentions for part in mention.parts or [mention])
    return dict.fromkeys(
        (part.kind, part.value)
        for part in parts
        if part.kind not in ("letter", "initial")
    )


def _list_entities(key: bytes, texts: pa.Array, ordinary: set[str]) -> Columns:
    entities_by_row = [None] * len(texts)
    for row, _, mentions in find_mentions(texts, ordinary):
        entities_by_row[row] = [
            (entity_tag(key, *entity), *entity)
            for entity in _distinct_entities(mentions)
        ]
    return [entities_by_row]


def _extract_lookup_keys(key: bytes, texts: pa.Array) -> tuple[list[int], list[str]]:
    """Return ambiguous words and the tags of all possible entities. Ordinary words can only remove name matches."""
    rows, keys = doubtful_words(texts)
    entities = [(row, ("neutral_name", word)) for row, word in zip(rows, keys)]
    entities += [
        (row, entity)
        for row, _, mentions in find_mentions(texts)
        for entity in _distinct_entities(mentions)
    ]
    return rows + [row for row, _ in entities], keys + [
        entity_tag(key, *entity) for _, entity in entities
    ]


def _keys(facts: pa.Table) -> set[str]:
    return set(facts["key"].to_pylist())


def _surrogates_by_key(facts: pa.Table) -> dict[str, str | None]:
    """Map tags to their surrogates, and ordinary words to ``None``."""
    return dict(zip(facts["key"].to_pylist(), facts["surrogate"].to_pylist()))


def _split_mailboxes(batch: pa.RecordBatch) -> Columns:
    rows, tokens = [], []
    for row, address in enumerate(batch["value"].to_pylist()):
        runs = regex.findall(r"\p{L}+", address.rpartition("@")[0])
        row_tokens = sorted(
            {
                token
                for run in runs
                for split in segment_mailbox(run)
                for token in split
                if token[1:]
            }
        )
        rows += [row] * len(row_tokens)
        tokens += row_tokens
    return batch["tag"].take(np.array(rows, np.int64)), tokens


def _with_format_cardinality(key: bytes, batch: pa.RecordBatch) -> Columns:
    """Append the id and cardinality of each entity's format."""
    format_ids = np.zeros(len(batch), np.uint64)
    cardinalities = np.full(len(batch), math.inf)
    for row, entity in enumerate(batch.to_pylist(maps_as_pydicts="strict")):
        if not entity["kind"].endswith("_name"):
            domain = build_surrogate_format(
                key, entity["kind"], entity["value"], entity["names"]
            )
            format_ids[row], cardinalities[row] = (
                xxhash.xxh3_64_intdigest(domain.name.encode()),
                domain.size,
            )
    return *batch.columns, format_ids.view(np.int64), cardinalities


def _generate_candidates(
    key: bytes, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each entity's next candidates. Its original value is deferred until all others have been tried."""

    def iter_candidates(entity: dict) -> Iterator[tuple]:
        candidates = generate_surrogates(
            key, entity["kind"], entity["value"], entity["attempt"], entity["names"]
        )
        for attempt, value in enumerate(
            islice(chain(candidates, [entity["value"]]), width), entity["attempt"]
        ):
            if value != entity["value"] or attempt == entity["room"]:
                yield entity["tag"], attempt, value

    rows = (
        row
        for batch in batches
        for entity in batch.to_pylist(maps_as_pydicts="strict")
        for row in iter_candidates(entity)
    )
    while chunk := list(islice(rows, CANDIDATES_PER_BATCH)):
        yield [list(column) for column in zip(*chunk)]


def _replace_entities(
    key: bytes, texts: pa.Array, facts: Mapping[str, str | None]
) -> Columns:
    new_texts = []
    spans = [[] for _ in range(len(texts))]
    for row, text, mentions in find_mentions(texts, facts):
        surrogates = {}
        for kind, value in _distinct_entities(mentions):
            surrogates[kind, value] = facts.get(entity_tag(key, kind, value)) or next(
                generate_surrogates(key, kind, value)
            )
            if kind.endswith("_name"):
                surrogates["initial", value] = surrogates[kind, value][0]

        fragments, cursor, shift = [], 0, 0
        for mention in mentions:
            start = mention.start + shift
            for part in mention.parts or [mention]:
                surrogate = surrogates.get(
                    (part.kind, part.value)
                ) or substitute_letter(key, part.value[0])
                fragments += [
                    text[cursor : part.start],
                    _match_mention_format(text[part.start : part.end], part, surrogate),
                ]
                cursor = part.end
                shift = shift + len(fragments[-1]) - (part.end - part.start)
            spans[row].append((mention.kind, start, mention.end + shift))
        new_texts.append("".join([*fragments, text[cursor:]]))
    counts = np.array([len(row_spans) for row_spans in spans])
    return (
        pc.replace_with_mask(texts, counts > 0, pa.array(new_texts, texts.type)),
        counts,
        spans,
    )


def _match_mention_format(original: str, mention: Mention, surrogate: str) -> str:
    """Format a surrogate with the capitalization and separators of the mention it replaces."""
    if original == mention.value:
        return surrogate
    if mention.kind.endswith("_name") or mention.kind in ("letter", "initial"):
        return surrogate.upper() if original.isupper() else surrogate.capitalize()
    if mention.kind in ("email", "ipv6"):
        return surrogate.upper() if original.isupper() else surrogate
    surrogate_chars = iter(surrogate)
    return "".join(
        next(surrogate_chars) if char.isalnum() else char for char in original
    )
