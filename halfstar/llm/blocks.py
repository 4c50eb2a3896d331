"""Score texts against more language models than fit in one process.

Distinct texts are hash-partitioned into *blocks* of bounded size, and languages into *panels*. Each task loads one
block and the data it needs from one panel. Spark selects each text's best panel and joins the result to the input rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from halfstar.llm.corpus import DOCUMENT_BYTES, Columns, digest_columns, map_groups
from halfstar.operators.lookup import HotKeys, lookup
from halfstar.sources.scratch import materialize

BLOCK_BYTES = 1 << 20

# Models whose measured size is within this limit are broadcast to every Python worker instead of being partitioned.
MAX_BROADCAST_BYTES = 32 << 20


class TextBlocks:
    """Texts deduplicated on the string columns ``input_cols``, stored in ``rows`` with a ``digest`` and ``block``."""

    def __init__(
        self,
        docs: DataFrame,
        input_cols: Sequence[str] = ("text",),
        block_bytes: int = BLOCK_BYTES,
    ):
        self._inputs = input_cols
        self._docs = docs.select("*", digest_columns(*input_cols))
        distinct = materialize(
            self._docs.groupBy("digest").agg(
                *[F.max(name).alias(name) for name in input_cols]
            )
        )
        self.n_bytes = (
            distinct.agg(
                F.sum(zeroifnull(octet_length("text")) + DOCUMENT_BYTES)
            ).first()[0]
            or 1
        )
        self.n_blocks = math.ceil(self.n_bytes / block_bytes)
        self.rows = distinct.withColumn(
            "block", pmod(xxhash64("digest"), lit(self.n_blocks))
        )

    def for_each_block(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``block``."""
        return df.withColumn("block", _explode_range(self.n_blocks))

    def compare(
        self,
        model_rows: DataFrame,
        n_panels: int,
        score_fn: Callable[..., Columns],
        schema: str,
    ) -> DataFrame:
        """Return the ``digest`` and the output of ``score_fn`` for each text and panel.

        ``score_fn`` receives the panel's model rows and the input columns. Each row of ``model_rows`` must have the
        ``lang`` it describes and its target ``block``.
        """
        input_cols = self._inputs
        model_cols = model_rows.columns

        def score_group(group: pa.RecordBatch) -> Columns:
            texts = group.filter(pc.is_valid(group["digest"]))
            panel = group.filter(pc.is_null(group["digest"]))
            return texts["digest"], *score_fn(
                pa.table(panel.select(model_cols)), *texts.select(input_cols).columns
            )

        panels = model_rows.withColumn("panel", pmod(xxhash64("lang"), lit(n_panels)))
        combined = self.rows.withColumn("panel", _explode_range(n_panels)).unionByName(
            panels, allowMissingColumns=True
        )
        return map_groups(
            combined, ["block", "panel"], score_group, f"digest binary, {schema}"
        )

    def attach(self, results: DataFrame) -> DataFrame:
        """Join ``results``, which must have one row per ``digest``, back to the original input rows."""
        return lookup(
            self._docs,
            materialize(results),
            ["digest"],
            HotKeys(self._docs.select("digest")),
        )


def _explode_range(end: int) -> Column:
    return explode(sequence(lit(0), lit(end - 1)))
