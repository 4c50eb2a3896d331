"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of bounded size, and each group is packed independently in one task. A
document is split only if it is longer than a sequence, into full sequences and one remainder.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    crc32,
    inline,
    lit,
    pmod,
    substring,
    transform,
    xxhash64,
)

from halfstar.llm.arrays import (
    sizes_to_bounds,
    concat_ranges,
    row_sums,
    find_run_bounds,
    to_binary,
    to_lists,
)
from halfstar.llm.corpus import Columns, Corpus, map_groups
from halfstar.llm.encoding import Encoder

GROUP_BYTES = 8 << 20
ID_BYTES = 4

_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_PIECE_TYPE = f"struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>"
_SEQUENCES_SCHEMA = (
    f"sequence_id long, n_tokens long, input_ids binary, pieces array<{_PIECE_TYPE}>"
)


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node stores the maximum in its subtree."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Place an item in the first bin with enough capacity, in logarithmic time, and return that bin's index."""
        remaining, node = self.room, 1
        while node < self.leaves:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        remaining[node] -= size
        bin_index = node - self.leaves
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_index


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, numbered consecutively from 0. Items of equal size are placed in input order."""
    order = np.argsort(-sizes, kind="stable")
    tree = TournamentTree(len(sizes), capacity)
    bins = np.empty(len(sizes), np.int64)
    bins[order] = [tree.place(size) for size in sizes[order].tolist()]
    return bins


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int = 1024,
    pad_id: int = 0,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens`` (unpadded), ``input_ids`` and ``pieces``.

    ``input_ids`` holds little-endian uint32 token ids. Sequences are padded to ``capacity``, unless their length is a
    power of two and so already fits a shorter batch. Each piece records its ``doc_id``, its ``start`` among that
    document's ``doc_tokens`` tokens, its ``length`` and its ``offset`` in the sequence. Sequence ids are unique but not
    consecutive. The result is independent of input order and partitioning; ``doc_id`` breaks ties in piece length.

    A null or empty text is encoded as just ``end_id``, and empty input produces no sequences. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")

    def pack_group(group: pa.RecordBatch) -> Columns:
        group = group.sort_by("doc_id")
        token_ids, token_bounds = encoder.encode(group["text"], end_id)
        doc_tokens = np.diff(token_bounds)
        n_pieces = -(-doc_tokens // capacity)
        rows = np.repeat(np.arange(len(group)), n_pieces)
        starts = concat_ranges(0, n_pieces) * capacity
        lengths = np.minimum(doc_tokens[rows] - starts, capacity)

        bins = first_fit_decreasing(lengths, capacity)
        order = np.lexsort((-lengths, bins))
        bins = bins[order]
        rows = rows[order]
        starts = starts[order]
        lengths = lengths[order]
        piece_bounds = find_run_bounds(bins)
        n_tokens = row_sums(lengths, piece_bounds)
        offsets = sizes_to_bounds(lengths)[:-1] - sizes_to_bounds(n_tokens)[bins]

        padded_bounds = sizes_to_bounds(
            np.where(n_tokens & (n_tokens - 1), capacity, n_tokens)
        )
        padded = np.full(padded_bounds[-1], pad_id, token_ids.dtype)
        for source, target, length in zip(
            token_bounds[rows] + starts, padded_bounds[bins] + offsets, lengths
        ):
            padded[target : target + length] = token_ids[source : source + length]

        fields = [
            group["doc_id"].take(rows),
            starts,
            lengths,
            doc_tokens[rows],
            offsets,
        ]
        pieces = to_lists(
            pa.StructArray.from_arrays(fields, _PIECE_FIELDS), piece_bounds
        )
        sequence_ids = (group["group"][0].as_py() << 32) + np.arange(len(n_tokens))
        return sequence_ids, n_tokens, to_binary(padded, padded_bounds), pieces

    corpus = Corpus.of(docs)
    n_groups = corpus.n_groups(group_bytes)
    docs_with_group = corpus.rows.withColumn(
        "group", pmod(xxhash64(lit(seed), "doc_id"), lit(n_groups))
    )
    return map_groups(docs_with_group, ["group"], pack_group, _SEQUENCES_SCHEMA)


def piece_digests(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the CRC-32 of that piece's slice of ``input_ids``."""

    def with_checksum(piece):
        token_bytes = substring(
            "input_ids",
            (piece.offset * ID_BYTES + 1).cast("int"),
            (piece.length * ID_BYTES).cast("int"),
        )
        return piece.withField("ids_crc32", crc32(token_bytes))

    pieces = sequences.select("sequence_id", inline(transform("pieces", with_checksum)))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
