"""Detect duplicate fingerprints at scale and group their occurrences by document.

There is about one fingerprint per word of the corpus, and a Spark row for each would be several times its size. They
are therefore shuffled as *packets*: rows that each hold thousands of fixed-width records for the same bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    sizes_to_bounds,
    combine,
    factorize,
    from_binary,
    mix64,
    find_run_bounds,
    to_binary,
)
from halfstar.llm.corpus import Columns, Corpus, map_each_batch, map_groups
from halfstar.sources.scratch import ScratchFolder

BUCKET_RECORDS = 1 << 19
MAX_FANOUT = 512

# Fingerprinting needs about 40x the text size in memory, so it uses smaller batches than other operations.
TEXT_BATCH_BYTES = 2 << 20

# Occurrence states: no duplicate seen so far, first of several occurrences, or duplicate of an earlier occurrence.
ALONE, FIRST, LATER = 0, 1, 2

_PACKETS = "bucket long, size long, keys binary, rest binary"


def occurrence_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("key", "<u8", (lanes,)), ("doc_id", "<i8"), ("place", "<u4"), ("state", "u1")]
    )


def build_occurrences(
    doc_ids: np.ndarray, positions: np.ndarray, *key: np.ndarray
) -> np.ndarray:
    """Build occurrence records for keys of one or two 64-bit lanes. Input must be sorted by document and position."""
    records = np.zeros(len(doc_ids), occurrence_dtype(len(key)))
    records["key"], records["doc_id"], records["place"] = (
        np.column_stack(key),
        doc_ids,
        positions,
    )
    return records


def fingerprints(records: np.ndarray) -> np.ndarray:
    """Return a 64-bit fingerprint of each record's key."""
    lanes = records["key"].T
    return lanes[0] if len(lanes) == 1 else combine(*lanes)


@dataclass(frozen=True)
class HashPartitioner:
    """Partitions records by their ``route`` hash into buckets that fit in a task's memory.

    With millions of buckets, a batch would hold only a record or two per bucket, so a batch is split into at most
    ``fanout`` packets. Records go through several shuffle rounds (``hops``), each resolving one digit of the bucket id.
    """

    dtype: np.dtype
    route: Callable[[np.ndarray], np.ndarray]
    fanout: int
    hops: int

    @classmethod
    def sized(
        cls, spark: SparkSession, dtype: np.dtype, route: Callable, n_records: int
    ) -> HashPartitioner:
        n_buckets = max(
            math.ceil(n_records / BUCKET_RECORDS),
            min(2 * spark.sparkContext.defaultParallelism, MAX_FANOUT),
        )
        hops = max(1, math.ceil(math.log(n_buckets, MAX_FANOUT)))
        return cls(dtype, route, math.ceil(n_buckets ** (1 / hops)), hops)

    def pack(self, records: np.ndarray) -> Columns:
        """Serialize records into packets for the first shuffle round.

        Keys are random, so they are left uncompressed. Document ids are delta-encoded and the non-key fields are
        byte-shuffled (byte ``i`` of all records is stored contiguously), which compresses 13 bytes to about 2.
        """
        source_bucket = (
            int(combine(mix64(records["doc_id"]), records["place"]).sum())
            if self.hops > 1
            else 0
        )
        return self._pack(records, 0, source_bucket)

    def gather(
        self, packets: DataFrame, func: Callable[[np.ndarray], Columns], schema: str
    ) -> DataFrame:
        """Shuffle the packets and apply ``func`` to each bucket's records. Record order is not guaranteed."""
        for hop in range(1, self.hops):
            packets = map_groups(
                packets, ["bucket"], partial(self._forward, hop), _PACKETS
            )
        return map_groups(
            packets, ["bucket"], lambda bucket: func(self._unpack(bucket)), schema
        )

    def _forward(self, hop: int, bucket: pa.RecordBatch) -> Columns:
        return self._pack(self._unpack(bucket), hop, bucket["bucket"][0].as_py())

    def _pack(self, records: np.ndarray, hop: int, source_bucket: int) -> Columns:
        digits = (self.route(records) // self.fanout**hop % self.fanout).astype(
            np.uint16
        )
        order = np.argsort(digits, kind="stable")
        bounds = find_run_bounds(digits[order])
        sorted_records = records.take(order)
        codec = pa.Codec("zstd", 1)
        keys = np.ascontiguousarray(sorted_records["key"])
        first_ids = sorted_records["doc_id"][bounds[:-1]]
        sorted_records["doc_id"][1:] = np.diff(sorted_records["doc_id"])
        sorted_records["doc_id"][bounds[:-1]] = first_ids
        payload_bytes = sorted_records.view(np.uint8).reshape(-1, self.dtype.itemsize)[
            :, self.dtype["key"].itemsize :
        ]
        payloads = [
            codec.compress(payload_bytes[start:end].T.tobytes(), asbytes=True)
            for start, end in pairwise(bounds)
        ]
        buckets = source_bucket % self.fanout ** (self.hops - 1) * self.fanout + digits[
            order[bounds[:-1]]
        ].astype(np.int64)
        return (
            buckets,
            np.diff(bounds),
            to_binary(keys.ravel(), bounds * keys.shape[1]),
            payloads,
        )

    def _unpack(self, packets: pa.RecordBatch) -> np.ndarray:
        bounds = sizes_to_bounds(packets["size"].to_numpy())
        codec = pa.Codec("zstd")
        records = np.empty(bounds[-1], self.dtype)
        records["key"] = from_binary(packets["keys"], "<u8")[0].reshape(
            len(records), -1
        )
        record_bytes = records.view(np.uint8).reshape(len(records), -1)
        doc_ids = records["doc_id"]
        for (start, end), payload in zip(pairwise(bounds), packets["rest"]):
            target = record_bytes[start:end, self.dtype["key"].itemsize :].T
            byte_planes = codec.decompress(payload.as_buffer(), target.size)
            target[:] = np.frombuffer(byte_planes, np.uint8).reshape(target.shape)
            doc_ids[start:end] = doc_ids[start:end].cumsum()
        return records


class Repeats:
    """A materialized table of occurrences whose key appears at least twice, each marked ``FIRST`` or ``LATER``.

    Hot keys cannot overflow a bucket. Each batch sends only its first occurrence of a key to that key's bucket;
    the others are already known to be duplicates and are salted across buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        lanes: int,
        n_records: int,
        send: Callable[[HashPartitioner], DataFrame],
    ):
        """``send`` packs about ``n_records`` occurrences using the given partitioner."""
        key_partitioner = HashPartitioner.sized(
            spark, occurrence_dtype(lanes), _key_partition_hash, n_records
        )
        self._by_document = doc_partitioner = HashPartitioner.sized(
            spark, occurrence_dtype(1), _document_partition_hash, n_records
        )
        duplicates_df = key_partitioner.gather(
            send(key_partitioner),
            lambda records: doc_partitioner.pack(_filter_repeated(records)),
            _PACKETS,
        )
        self._scratch = ScratchFolder(spark)
        self._packets = self._scratch.store(duplicates_df)

    @classmethod
    def in_texts(
        cls,
        corpus: Corpus,
        extract: Callable[[pa.RecordBatch], np.ndarray],
        n_records: int,
    ) -> Repeats:
        """Find duplicates among the one-lane occurrences that ``extract`` returns for each batch of documents."""
        # Sort for determinism, so a retried task forms the same batches and emits the same packets.
        sorted_df = corpus.rows.sortWithinPartitions("doc_id")

        def build_packets(partitioner: HashPartitioner) -> DataFrame:
            return map_each_batch(
                sorted_df,
                lambda batch: partitioner.pack(_mark_duplicates(extract(batch))),
                _PACKETS,
                TEXT_BATCH_BYTES,
            )

        return cls(sorted_df.sparkSession, 1, n_records, build_packets)

    def refine(
        self, derive: Callable[[np.ndarray], np.ndarray], n_records: int
    ) -> Repeats:
        """Find duplicates among the two-lane occurrences that ``derive`` builds from this table, which is discarded."""
        spark = self._packets.sparkSession
        staging = ScratchFolder(spark)

        def build_packets(partitioner: HashPartitioner) -> DataFrame:
            # Materialize the packets to free this table and its shuffle files before the next shuffle needs the space.
            packets = staging.store(
                self.per_document(
                    lambda records: partitioner.pack(_mark_duplicates(derive(records))),
                    _PACKETS,
                )
            )
            self.discard()
            return packets

        refined = Repeats(spark, 2, n_records, build_packets)
        staging.discard()
        return refined

    def per_document(
        self, func: Callable[[np.ndarray], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to batches sorted by document and position. A document is never split across batches."""
        return self._by_document.gather(
            self._packets, lambda records: func(_sort_by_position(records)), schema
        )

    def count(self) -> int:
        return self._packets.agg(F.sum("size")).first()[0] or 0

    def discard(self) -> None:
        self._scratch.discard()


def _document_partition_hash(records: np.ndarray) -> np.ndarray:
    return mix64(records["doc_id"])


def _key_partition_hash(records: np.ndarray) -> np.ndarray:
    hashes = mix64(fingerprints(records))
    duplicate_indices = np.flatnonzero(records["state"] == LATER)
    hashes[duplicate_indices] = combine(
        combine(hashes[duplicate_indices], records["doc_id"][duplicate_indices]),
        records["place"][duplicate_indices],
    )
    return hashes


def _sort_by_position(records: np.ndarray) -> np.ndarray:
    codes, first_indices = factorize(records["doc_id"])
    ranks = np.argsort(np.argsort(records["doc_id"][first_indices]))
    return records.take(
        np.argsort(ranks[codes] << 32 | records["place"], kind="stable")
    )


def _mark_duplicates(records: np.ndarray) -> np.ndarray:
    """Update ``state`` in place for duplicate keys among records sorted by document and position."""
    codes, first_indices = factorize(records["key"])
    states = np.full(len(records), LATER, np.uint8)
    states[first_indices] = np.where(np.bincount(codes) > 1, FIRST, ALONE)
    records["state"] = np.maximum(records["state"], states)
    return records


def _filter_repeated(records: np.ndarray) -> np.ndarray:
    """Return a bucket's records with duplicate keys. Once the keys are compared, one lane is enough to identify them."""
    codes, _ = factorize(records["key"])
    duplicates = _mark_duplicates(
        _sort_by_position(
            records.compress(
                (np.bincount(codes)[codes] > 1) | (records["state"] != ALONE)
            )
        )
    )
    occurrences = build_occurrences(
        duplicates["doc_id"], duplicates["place"], fingerprints(duplicates)
    )
    occurrences["state"] = duplicates["state"]
    return occurrences
