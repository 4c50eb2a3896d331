"""Store a tokenized corpus as ORC files sorted by ``doc_id``.

Each range partition is written as one file, a *shard*. ORC stores the token ids with integer run-length encoding, in
stripes that tasks can read in parallel. Every stripe has a row index with min/max ``doc_id`` statistics and a Bloom
filter for each row group, so point lookups decode only the row groups that contain the requested documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from halfstar.errors import MissingOutputError
from halfstar.llm.arrays import to_lists
from halfstar.llm.corpus import Columns, Corpus, map_partitions
from halfstar.llm.encoding import Encoder
from halfstar.session import create_local_dataframe
from halfstar.sources.folders import Location, VersionedFolder

# Target bytes of input text per shard. Shards may be smaller so that every core gets one.
SHARD_BYTES = 128 << 20
MIN_SHARD_BYTES = 2 << 20

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1000
BLOOM_FILTER_FPP = 0.01

_ENCODED_SCHEMA = "doc_id long, shard_start long, n_tokens long, ids array<int>"
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"


class TokenStore:
    """A versioned folder of token ids. Each write is committed on completion and replaces the previous version."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        end_id: int,
        shards: int | None = None,
        stripe_bytes: int = STRIPE_BYTES,
    ) -> TokenStore:
        """Tokenize each text in full, append ``end_id`` and store the ids. Corpus size sets the default shard count.

        Null or empty texts are stored as just ``end_id``, and empty input produces an empty store. Rows with a null id
        are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored.
        """

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            token_offset = 0
            for batch in batches:
                ids, bounds = encoder.encode(batch["text"], end_id)
                yield batch["doc_id"], token_offset + bounds[:-1], np.diff(
                    bounds
                ), to_lists(ids.view("<i4"), bounds)
                token_offset += len(ids)

        corpus = Corpus.of(docs)
        min_shards = min(
            self.spark.sparkContext.defaultParallelism, corpus.n_groups(MIN_SHARD_BYTES)
        )
        partitioned = corpus.rows.repartitionByRange(
            shards or max(corpus.n_groups(SHARD_BYTES), min_shards), "doc_id"
        )
        encoded = map_partitions(
            partitioned.sortWithinPartitions("doc_id"), encode_shard, _ENCODED_SCHEMA
        )
        options = {
            "compression": "zstd",
            # ORC format 0.12 uses RLEv2, the more compact integer run-length encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": 1,
            "orc.create.index": True,
            "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": BLOOM_FILTER_FPP,
        }
        version = self.folder.next_version()
        encoded.withColumn("shard", spark_partition_id()).write.options(**options).orc(
            str(self.folder / version)
        )

        sizes = self._files(version).groupBy("shard").agg(F.sum("n_tokens")).collect()
        self.folder.commit(
            version,
            {
                "tokenizer": encoder.name,
                "end_id": end_id,
                "shard_tokens": sorted(sizes),
            },
        )
        return self

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the total token count of all earlier documents), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` are pushed down to the ORC reader, which prunes files, stripes and row groups by metadata.
        """
        versions = self.folder.versions()
        if not versions:
            raise MissingOutputError(f"no token store was completed at {self.folder}")
        sizes = dict(self.folder.manifest(versions[-1])["shard_tokens"])
        offsets = create_local_dataframe(
            self.spark,
            zip(sizes, accumulate(sizes.values(), initial=0)),
            "shard int, offset long",
        )
        with_offsets = self._files(versions[-1]).join(
            broadcast(offsets), "shard", "left"
        )
        return with_offsets.select(
            "doc_id",
            (col("offset") + col("shard_start")).alias("start"),
            "n_tokens",
            "ids",
        )

    def fetch(self, doc_ids: Iterable[int]) -> DataFrame:
        """Look up a small set of documents by id. Unknown ids are ignored."""
        return self.read().where(col("doc_id").isin(list(doc_ids)))

    def _files(self, version: str) -> DataFrame:
        return self.spark.read.schema(_STORED_SCHEMA).orc(str(self.folder / version))
