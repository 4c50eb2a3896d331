"""Join texts to the rows they need from a lookup table that grows with the corpus, such as per-word statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, struct
from pyspark.sql.types import StructType

from halfstar.llm.corpus import (
    Columns,
    PassthroughColumns,
    annotate,
    digest_columns,
    map_each_batch,
    text_column,
)
from halfstar.operators.lookup import HotKeys, lookup
from halfstar.session import estimate_size_in_bytes
from halfstar.sources.scratch import ScratchFolder, materialize
from halfstar.sources.sizes import estimate_decoded_bytes

MAX_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class LookupTable:
    """A materialized ``table`` with one row per ``key``.

    ``needs`` returns the row indices and keys that a batch of texts may look up. ``prepare`` converts table rows, which
    may be unordered and contain duplicates, into the lookup data used to process the texts.
    """

    table: DataFrame
    needs: Callable[[pa.Array], tuple[Sequence[int], Sequence]]
    prepare: Callable[[pa.Table], object]
    broadcast_bytes: int = MAX_BROADCAST_BYTES

    def annotate(
        self,
        docs: DataFrame,
        compute: Callable[..., Columns],
        schema: str,
        keep: Sequence[str],
    ) -> DataFrame:
        """Return the ``keep`` columns plus the output of ``compute`` on the texts and the prepared lookup data.

        The table is broadcast if its estimated size is at most ``broadcast_bytes``. Otherwise, each text is joined to
        only the rows it needs.
        """
        table, prepare = self.table, self.prepare
        if (
            estimate_size_in_bytes(table) <= self.broadcast_bytes
            and estimate_decoded_bytes(table) <= self.broadcast_bytes
        ):
            broadcast_data = docs.sparkSession.sparkContext.broadcast(
                prepare(table.toArrow())
            )
            return annotate(
                docs, lambda texts: compute(texts, broadcast_data.value), schema, keep
            )

        def compute_with_joined_rows(texts: pa.Array, facts: pa.ListArray) -> Columns:
            return compute(texts, prepare(pa.Table.from_struct_array(facts.flatten())))

        output_columns = StructType.fromDDL(schema).names
        passthrough = PassthroughColumns(keep, output_columns)
        texts_df = docs.select(*passthrough.hidden, text_column()).select(
            "*", digest_columns("text")
        )
        joined_df = lookup(
            texts_df,
            self._per_text(texts_df),
            ["digest"],
            HotKeys(texts_df.select("digest")),
        )
        return annotate(
            joined_df, compute_with_joined_rows, schema, passthrough.aliases, ["facts"]
        ).select(*passthrough.restored, *output_columns)

    def _per_text(self, texts_df: DataFrame) -> DataFrame:
        get_lookup_keys = self.needs
        scratch = ScratchFolder(texts_df.sparkSession)

        def explode_lookup_keys(batch: pa.RecordBatch) -> Columns:
            row_indices, keys = get_lookup_keys(batch["text"])
            return batch["digest"].take(np.asarray(row_indices, np.int64)), keys

        schema = (
            f"digest binary, key {self.table.schema['key'].dataType.simpleString()}"
        )
        try:
            keys_df = scratch.store(
                map_each_batch(
                    texts_df.select("digest", "text"), explode_lookup_keys, schema
                )
            )
            matched_df = lookup(
                keys_df, self.table.withColumn("known", lit(True)), ["key"]
            ).where("known")
            return materialize(
                matched_df.groupBy("digest").agg(
                    collect_set(struct(*self.table.columns)).alias("facts")
                )
            )
        finally:
            scratch.discard()
