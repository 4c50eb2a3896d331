"""Partition the ratings once, so that fitting shuffles only biases and never reshuffles the ratings.

A rating links an item *cell* (item, year) to a user cell (user, supported genre string). Every fit repeats one step:
given a value for each cell on one side, sum those values over the ratings of each cell on the other side. A join and an
aggregation would shuffle every rating twice, including its keys. Here, as in blocked matrix factorisation, the keys are
shuffled only once:

- The links are partitioned by item into *strips*, with hot items spread across all strips to avoid skew. Each strip is
  subpartitioned by user into block-sized *tiles*, and a task deserializes one tile at a time.
- All cells of one *owner* (an item or a user) belong to the same ``CellBlock``, whose routing table records which
  strips reference which cells.
- Strips and cell blocks are bucketed and never reshuffled. A step shuffles only *packets* of values, without keys, in
  routing order: from the cell blocks to the strips, where they are summed, and on to the other side's cell blocks.

Each step therefore shuffles one value per user cell and strip, regardless of how many ratings the user has. More
ratings add tiles rather than strips, so shuffle volume stays proportional to the input. Strips are added only once they
are full, and the worst case is one value per rating.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from halfstar.operators.lookup import lookup
from halfstar.operators.packets import (
    BUSY_FILL,
    PACKET_SCHEMA,
    Packet,
    block_count,
    group_by_block,
    cut,
    deal,
    distinct,
    find,
    hash_to_block,
    serialize_packets,
    runs,
    deserialize_packets,
)
from halfstar.sources.scratch import ScratchFolder

# Sentinel cell id for ratings that have no finer-grained bias than their item or user bias.
NO_CELL = -1

# Limits task memory: a task holds all packets of a strip, plus its item cells.
MAX_TILES = 8

# Packet kinds: the two sides, links, rows partitioned by owner, and values in routing order.
# Values sent in multiple passes use consecutive kinds starting at ``_VALUES``.
ITEMS, USERS, _LINKS, _ROWS, _VALUES = range(5)


class CellBlock:
    """The cells of one block, sorted by ``owner`` and ``cell``, with their rating count ``n`` and sum ``total``."""

    def __init__(self, stored: pa.Table, incoming: pa.Table):
        self._block = stored["block"][0].as_py()
        self._inbox = incoming
        (self.owner, self.cell, self.n, total), (self._route,), self._peers = (
            deserialize_packets(stored)
        )
        self.total = total.view(np.float64)

    def received(self, by_owner: bool = False) -> np.ndarray:
        """Sum each value sent by the other side over each cell's ratings.

        With ``by_owner``, sum over each owner's ratings instead and place the result in the owner's first cell.
        """
        sums = {}
        routes = self._routes(by_owner)
        kinds = np.unique(self._inbox["kind"])
        for kind in kinds[kinds >= _VALUES]:
            for route, values in zip(
                routes, deserialize_packets(self._inbox, kind), strict=True
            ):
                if kind not in sums:
                    sums[kind] = np.zeros((len(values), len(self.n)))
                sums[kind][:, route] += values
        return np.vstack(list(sums.values()))

    def dealt(self, by_cell: bool = False) -> np.ndarray:
        """Look up each cell's values in a table partitioned by ``deal``.

        The table must have a row for every owner, or for every cell if ``by_cell`` is set.
        """
        rows = np.hstack(list(deserialize_packets(self._inbox, _ROWS)))
        n_keys = 1 + by_cell
        return rows[
            n_keys:, find(rows[:n_keys], np.stack([self.owner, self.cell][:n_keys]))
        ].view(np.float64)

    def keep(self, values: np.ndarray) -> pa.Table:
        """Serialize one value per cell into a packet addressed to this block, to carry state to a later step."""
        return serialize_packets([(self._block, _ROWS, self._block, values[None])])

    def kept(self) -> np.ndarray | int:
        """Return the values saved by ``keep``, or 0 if there are none."""
        return sum(values for (values,) in deserialize_packets(self._inbox, _ROWS))

    def send(self, values: np.ndarray, by_owner: bool = False) -> pa.Table:
        values, routes = np.atleast_2d(values), zip(
            self._peers[0], self._routes(by_owner)
        )
        return serialize_packets(
            (strip, _VALUES, self._block, values[:, route]) for strip, route in routes
        )

    def _routes(self, by_owner: bool) -> list[np.ndarray]:
        """Return the cell indices each strip references, or with ``by_owner`` each referenced owner's first cell."""
        routes = np.split(self._route, self._peers[1, 1:])
        if not by_owner:
            return routes
        first_idx = np.searchsorted(self.owner, self.owner)
        return [runs(first_idx[route])[0] for route in routes]


class RatingBlocks:
    """Blocked layout of about ``n_ratings`` rows of ``user_id, item_id, year_rated, rating`` with integer keys.

    ``items`` has each ``item_id`` with its rating count ``n``. Users get one cell per ``genres`` value listed in
    ``supported_genres``, identified by a ``genre_id``. All data is stored in ``folder``. Each strip has ``n_tiles``
    tiles.
    """

    def __init__(
        self,
        ratings: DataFrame,
        n_ratings: int,
        items: DataFrame,
        supported_genres: DataFrame | None,
        folder: ScratchFolder,
    ):
        n_strips = block_count(folder.spark, n_ratings, MAX_TILES)
        self.n_tiles = math.ceil(block_count(folder.spark, n_ratings) / n_strips)
        # Use a multiple of the tile count so that all users of a cell block hash to the same tile.
        self._count = n_blocks = n_strips * self.n_tiles
        items = items.dropna(subset="n")
        if supported_genres is None:
            items = items.withColumn("genre_id", lit(NO_CELL))
        else:
            genre_ids = supported_genres.select(
                "genres", monotonically_increasing_id().alias("genre_id")
            )
            self._genre_ids = folder.store(genre_ids)
            items = lookup(items, self._genre_ids, ["genres"]).fillna(
                NO_CELL, "genre_id"
            )
        hot_items_df = items.where(col("n") > BUSY_FILL * n_ratings / n_strips).select(
            "item_id", "genre_id"
        )
        hot_items = np.array(hot_items_df.collect(), np.int64).reshape(-1, 2).T

        numeric_ratings = _numbers(
            ratings, ["user_id", "item_id", "year_rated"], ["rating"]
        )
        genre_packets = deal(
            _numbers(items, ["item_id", "genre_id"], []), "item_id", n_strips, _ROWS
        )
        rating_packets = deal(
            numeric_ratings,
            "item_id",
            n_strips,
            _LINKS,
            spread=hot_items[0],
            n_parts=self.n_tiles,
        )
        strips = group_by_block(rating_packets.union(genre_packets), n_blocks)
        packets = strips.applyInArrow(
            lambda incoming: serialize_packets(
                _build_links(incoming, hot_items, n_blocks)
            ),
            PACKET_SCHEMA,
        )
        packets = folder.store_bucketed(packets, n_blocks, "block")
        cells = group_by_block(packets.where(col("kind") != _LINKS), n_blocks)
        blocks = cells.applyInArrow(
            lambda incoming: serialize_packets(_build_cell_blocks(incoming)),
            PACKET_SCHEMA,
        )
        self._links = packets.where(col("kind") == _LINKS)
        self._homes = folder.store_bucketed(blocks, n_blocks, "block")

    def deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Partition a numeric DataFrame into packets addressed to each owner's cell block.

        ``keys`` is the owner column, optionally followed by a cell column.
        """
        return deal(
            _numbers(df, keys, df.drop(*keys).columns), keys[0], self._count, _ROWS
        )

    def visit(
        self,
        side: int,
        packets: DataFrame | None,
        func: Callable[[CellBlock], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each cell block of ``side`` with its incoming packets, and return the resulting rows."""

        def apply_to_block(stored: pa.Table, incoming: pa.Table) -> pa.Table:
            return func(CellBlock(stored, incoming)) if len(stored) else pa.table({})

        packets = self._homes.limit(0) if packets is None else packets
        return self._meet(
            self._homes.where(col("kind") == side), packets, apply_to_block, schema
        )

    def send(
        self,
        side: int,
        packets: DataFrame | None,
        compute_values: Callable[[CellBlock], np.ndarray],
        pass_index: int = 0,
        by_user: bool = False,
    ) -> DataFrame:
        """Compute values for the cells of ``side``, and return packets of their partial sums for the other side.

        Packets from multiple passes can be unioned, and are then received in ``pass_index`` order. With ``by_user``,
        a user's cells are treated as one: only the first cell's values are sent, and sums must be received with
        ``by_owner``.
        """
        by_owner = by_user and side == USERS

        def sum_over_links(links: pa.Table, incoming: pa.Table) -> pa.Table:
            return serialize_packets(
                _cross(links, incoming, side, _VALUES + pass_index, by_user)
            )

        outgoing = self.visit(
            side,
            packets,
            lambda block: block.send(compute_values(block), by_owner),
            PACKET_SCHEMA,
        )
        return self._meet(self._links, outgoing, sum_over_links, PACKET_SCHEMA)

    def with_genres(self, cells: DataFrame) -> DataFrame:
        """Replace ``genre_id`` with ``genres``."""
        return lookup(cells, self._genre_ids, ["genre_id"]).drop("genre_id")

    def _meet(
        self, stored: DataFrame, packets: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        grouped = stored.toDF(*stored.columns).groupBy("block")
        return grouped.cogroup(group_by_block(packets, self._count)).applyInArrow(
            func, schema
        )


def _numbers(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    return df.select(
        *[col(key).cast("long") for key in keys],
        *[col(name).cast("double") for name in values],
    )


def _build_links(
    incoming: pa.Table, hot_items: np.ndarray, n_blocks: int
) -> Iterator[Packet]:
    """Assign cell indices to a strip's ratings.

    The links and both sides' block offsets stay in the strip, and the cells are sent to their cell blocks.
    """
    strip = incoming["block"][0].as_py()
    rating_packets = incoming.filter(incoming["kind"].to_numpy() == _LINKS)
    if not len(rating_packets):
        return
    genres = np.hstack([hot_items, *deserialize_packets(incoming, _ROWS)])
    sources = rating_packets["source"].to_numpy()
    tiles, item_cells, n_item_cells = [], [], 0
    for tile in np.unique(sources):
        user, item, year, rating = np.hstack(
            list(deserialize_packets(rating_packets.filter(sources == tile)))
        )
        genre = genres[1, find(genres[:1], item[None])]
        ones = np.ones_like(user)
        cells, block_runs, user_idx = _aggregate_cells(
            user, genre, ones, rating, n_blocks
        )
        yield from cut(cells, block_runs, USERS, strip)
        tile_item_cells, _, item_idx = _aggregate_cells(
            item, year, ones, rating, n_blocks
        )
        owners = np.r_[0, np.cumsum(cells[0, 1:] != cells[0, :-1])]
        links = np.stack([user_idx, item_idx + n_item_cells]).astype(np.int32)[
            :, np.argsort(user_idx)
        ]
        tiles.append((block_runs, owners[None], links))
        item_cells.append(tile_item_cells)
        n_item_cells += tile_item_cells.shape[1]

    item_cells = np.hstack(item_cells)
    cells, block_runs, cell_idx = _aggregate_cells(*item_cells, n_blocks)
    yield from cut(cells, block_runs, ITEMS, strip)
    yield strip, _LINKS, 0, block_runs
    yield strip, _LINKS, 1, np.array([[cells.shape[1]]])
    for tile_number, (*user_metadata, (user_idx, item_idx)) in enumerate(tiles, 1):
        matrices = [*user_metadata, np.stack([user_idx, cell_idx[item_idx]])]
        yield from (
            (strip, _LINKS, position, matrix)
            for position, matrix in enumerate(matrices, tile_number * len(matrices))
        )


def _aggregate_cells(
    owner: np.ndarray, cell: np.ndarray, n: np.ndarray, total: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum ``n`` and ``total`` by owner and cell.

    Returns the aggregated cells sorted by block, the ``runs`` of their block ids, and each input row's cell index.
    """
    block = hash_to_block(owner, n_blocks)
    first_idx, cell_idx = distinct(block, owner, cell)
    n = np.bincount(cell_idx, n).astype(np.int64)
    total = np.bincount(cell_idx, total.view(np.float64))
    return (
        np.stack([owner[first_idx], cell[first_idx], n, total.view(np.int64)]),
        runs(block[first_idx]),
        cell_idx,
    )


def _build_cell_blocks(incoming: pa.Table) -> Iterator[Packet]:
    """Yield each side's ``CellBlock`` data: its cells, its routing table, and each strip's offset into that table."""
    block = incoming["block"][0].as_py()
    for side in (ITEMS, USERS):
        if parts := list(deserialize_packets(incoming, side)):
            owner, cell, n, total = np.hstack(parts)
            first_idx, route = distinct(owner, cell)
            n = np.bincount(route, n).astype(np.int64)
            total = np.bincount(route, total.view(np.float64))
            sources = np.sort(
                incoming["source"].to_numpy()[incoming["kind"].to_numpy() == side]
            )
            offsets = np.cumsum([0, *(part.shape[1] for part in parts[:-1])])
            cells = np.stack(
                [owner[first_idx], cell[first_idx], n, total.view(np.int64)]
            )
            for position, matrix in enumerate(
                [cells, route[None], np.stack([sources, offsets])]
            ):
                yield block, side, position, matrix


def _cross(
    links: pa.Table, incoming: pa.Table, side: int, kind: int, by_user: bool
) -> Iterator[Packet]:
    """Sum one side's cell values over a strip's links, grouped by the cells of the other side."""
    strip = links["block"][0].as_py()
    matrices = deserialize_packets(links)
    item_block_runs = next(matrices)
    n_item_cells = next(matrices).item()
    tiles = _iter_tiles(matrices, by_user)
    if side == ITEMS:
        values = np.hstack(list(deserialize_packets(incoming)))
        for block_runs, user_idx, item_idx in tiles:
            yield from cut(
                np.stack([np.bincount(user_idx, row[item_idx]) for row in values]),
                block_runs,
                kind,
                strip,
            )
    else:
        sums = 0
        for block_runs, user_idx, item_idx in tiles:
            values = np.hstack(
                list(
                    deserialize_packets(
                        incoming.filter(np.isin(incoming["source"], block_runs[0]))
                    )
                )
            )
            sums += np.stack(
                [np.bincount(item_idx, row[user_idx], n_item_cells) for row in values]
            )
        yield from cut(sums, item_block_runs, kind, strip)


def _iter_tiles(
    matrices: Iterator[np.ndarray], by_user: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's ``runs`` of user block ids, and the user cell and item cell indices of its links.

    With ``by_user``, the user side is indexed by user instead of by cell.
    """
    for block_runs, (owners,), (user_idx, item_idx) in zip(
        matrices, matrices, matrices
    ):
        yield (
            (
                np.stack([block_runs[0], owners[block_runs[1]]]),
                owners[user_idx],
                item_idx,
            )
            if by_user
            else (block_runs, user_idx, item_idx)
        )
