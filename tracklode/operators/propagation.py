"""Weighted sums of each node's neighbour vectors, computed by block matrix multiplication.

Nodes are split into stripes of consecutive IDs, which are assigned to blocks round-robin. Each task sums one
block. A vector is sent once to each block that contains a neighbour of its node, instead of once per link.
Vectors and links are shuffled as packed integers, so sums are exact and independent of row order.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from tracklode.operators.joins import union_all
from tracklode.sources.workspace import LoopState, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each extra block receives its own copy of most vectors, so add blocks only when the sums need the memory.
_MIN_BLOCKS = 8
_BLOCK_BYTES = 2**29
_STRIPE_NODES = 4096

# `wanted` is a routing bitmap with one bit per block and node; `sent` has one bit per node.
_STRIPE_SCHEMA = (
    "stripe long, vectors binary, wanted binary, links binary, totals array<long>"
)
_MESSAGE_SCHEMA = "block long, stripe long, sent binary, vectors binary"
_TILE_SCHEMA = "block long, stripe long, sources binary, targets binary, weights binary"

Batches = Iterator[pa.RecordBatch]


class _Grid(NamedTuple):
    nodes: int
    dimensions: int
    blocks: int
    width: int


class VectorGraph:
    """Graph that propagates node vectors along weighted links.

    `vectors` has a `node` ID, consecutive from 0, and a `vector` of 16-bit integers. `links` has a `target`,
    a `source` and an integer `weight`. It must list every link in both directions and include every node.
    """

    def __init__(self, vectors: DataFrame, links: DataFrame, dimensions: int):
        self.nodes = vectors.count()
        num_blocks = max(_MIN_BLOCKS, -(-self.nodes * dimensions * 8 // _BLOCK_BYTES))
        self._grid = grid = _Grid(
            self.nodes,
            dimensions,
            num_blocks,
            min(_STRIPE_NODES, self.nodes // num_blocks + 1),
        )
        tile_keys = expr(f"source div {grid.width}"), expr(
            f"target div {grid.width} % {num_blocks}"
        )
        partitioned_links = links.repartition(*tile_keys).sortWithinPartitions(
            *tile_keys, "source"
        )
        self._tiles = materialize(
            partitioned_links.mapInArrow(partial(_pack_links, grid), _TILE_SCHEMA)
        )
        stripes = vectors.select(
            "node", "vector", expr(f"node div {grid.width}").alias("stripe")
        ).groupBy("stripe")
        cogrouped = stripes.cogroup(
            self._tiles.select("stripe", "block", "sources").groupBy("stripe")
        )
        self._stripes = LoopState(
            cogrouped.applyInArrow(
                lambda nodes, tiles: _pack_stripe(grid, nodes, tiles), _STRIPE_SCHEMA
            )
        )

    def totals(self) -> list[int]:
        """Return the element-wise sum of all vectors."""
        sums = (
            zeroifnull(F.sum(col("totals")[dim]))
            for dim in range(self._grid.dimensions)
        )
        return list(self._stripes.rows.agg(*sums).first())

    def advance(self, centre: Sequence[int], length: int) -> None:
        """Replace each node's vector with the weighted sum of its source vectors.

        `centre` is subtracted from each source vector first. The sum is scaled to norm `length` and truncated.
        """
        messages = self._stripes.rows.drop("links", "totals").mapInArrow(
            partial(_send_messages, self._grid), _MESSAGE_SCHEMA
        )
        self._stripes.advance(
            union_all(messages, self._tiles)
            .repartitionById(self._grid.blocks, col("block").cast("int"))
            .sortWithinPartitions("block", "stripe", col("sent").isNull())
            .mapInArrow(
                partial(_sum_blocks, self._grid, np.array(centre, np.int64), length),
                _STRIPE_SCHEMA,
            )
        )

    def rows(self) -> DataFrame:
        """Return each `node` with its `vector` and the number of `links` summed in the last iteration."""
        return self._stripes.rows.mapInArrow(
            partial(_unpack_stripes, self._grid),
            "node long, links long, vector array<int>",
        )


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd. High-order bytes vary little, so each byte plane is compressed separately."""
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    return values.nbytes.to_bytes(4) + b"".join(
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
    )


def _decompress_ints(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed[4:], int.from_bytes(packed[:4]), "zstd"), np.uint8
    )
    return planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def _pack_links(grid: _Grid, batches: Batches) -> Batches:
    """Pack each run of links from one stripe to one block into a row, storing endpoints as offsets within each."""
    for batch in batches:
        source_stripe, source_offset = np.divmod(batch["source"].to_numpy(), grid.width)
        target_stripe, target_offset = np.divmod(batch["target"].to_numpy(), grid.width)
        local_stripe, block = np.divmod(target_stripe, grid.blocks)
        columns = {
            "sources": source_offset.astype(np.uint16),
            "targets": (local_stripe * grid.width + target_offset).astype(np.int32),
            "weights": batch["weight"].to_numpy().astype(np.int64),
        }
        run_starts = np.flatnonzero(
            np.diff(source_stripe, prepend=-1) | np.diff(block, prepend=-1)
        )
        runs = list(pairwise([*run_starts, len(batch)]))
        packed = {
            name: [_compress_ints(values[start:end]) for start, end in runs]
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {
                "block": block[run_starts].tolist(),
                "stripe": source_stripe[run_starts].tolist(),
                **packed,
            }
        )


def _pack_stripe(grid: _Grid, nodes: pa.Table, tiles: pa.Table) -> pa.Table:
    vectors = np.zeros((grid.width, grid.dimensions), np.int16)
    flat_vectors = nodes["vector"].combine_chunks().flatten().to_numpy()
    vectors[nodes["node"].to_numpy() % grid.width] = flat_vectors.reshape(
        -1, grid.dimensions
    )
    routing_bitmap = _empty_block_bitmap(grid, grid.width)
    for tile in _rows(tiles.to_batches()):
        _set_block_bits(
            routing_bitmap, tile["block"], _decompress_ints(tile["sources"], np.uint16)
        )
    return pa.table(
        _build_stripe_batch(
            nodes["stripe"][0].as_py(),
            vectors,
            routing_bitmap,
            np.zeros(grid.width, np.int64),
        )
    )


def _empty_block_bitmap(grid: _Grid, num_nodes: int) -> np.ndarray:
    return np.zeros((-(-grid.blocks // 8), num_nodes), np.uint8)


def _set_block_bits(wanted: np.ndarray, block: int, node_offsets: np.ndarray) -> None:
    wanted[block // 8, node_offsets] |= 1 << block % 8


def _build_stripe_batch(
    number: int, vectors: np.ndarray, wanted: np.ndarray, links: np.ndarray
) -> pa.RecordBatch:
    packed = {
        "vectors": _compress_ints(vectors),
        "wanted": _compress_ints(wanted),
        "links": _compress_ints(links),
    }
    return pa.RecordBatch.from_pylist(
        [{"stripe": number, **packed, "totals": vectors.sum(0, np.int64).tolist()}]
    )


def _send_messages(grid: _Grid, batches: Batches) -> Batches:
    """Yield one message per stripe and destination block, containing only the vectors that block needs."""
    for row in _rows(batches):
        vectors = _decompress_ints(row["vectors"], np.int16).reshape(grid.width, -1)
        routing_bitmap = _decompress_ints(row["wanted"], np.uint8).reshape(
            -1, grid.width
        )
        messages = []
        for block, send_mask in enumerate(
            np.unpackbits(routing_bitmap, axis=0, bitorder="little").view(bool)
        ):
            if send_mask.any():
                packed = {
                    "sent": _compress_ints(np.packbits(send_mask)),
                    "vectors": _compress_ints(vectors[send_mask]),
                }
                messages.append({"block": block, "stripe": row["stripe"], **packed})
        yield pa.RecordBatch.from_pylist(messages)


def _sum_blocks(
    grid: _Grid, centre: np.ndarray, length: int, batches: Batches
) -> Batches:
    """Aggregate each block's messages into updated stripes. Each message must directly precede the links that use it."""
    dims = np.arange(grid.dimensions)
    for block, rows in groupby(_rows(batches), itemgetter("block")):
        stripe_ids = range(block, -(-grid.nodes // grid.width), grid.blocks)
        block_size = len(stripe_ids) * grid.width
        sums = np.zeros((block_size, len(dims)), np.int64)
        link_counts = np.zeros(block_size, np.int64)
        routing_bitmap = _empty_block_bitmap(grid, block_size)
        for row in rows:
            if row["sent"] is not None:
                vector_indices = (
                    np.unpackbits(_decompress_ints(row["sent"], np.uint8)).cumsum(
                        dtype=np.int64
                    )
                    - 1
                )
                centred = (
                    _decompress_ints(row["vectors"], np.int16).reshape(-1, len(dims))
                    - centre
                )
                continue
            targets = _decompress_ints(row["targets"], np.int32).astype(np.int64)
            contributions = centred[
                vector_indices[_decompress_ints(row["sources"], np.uint16)]
            ]
            contributions *= _decompress_ints(row["weights"], np.int64)[:, None]
            np.add.at(
                sums.reshape(-1),
                (targets[:, None] * len(dims) + dims).ravel(),
                contributions.ravel(),
            )
            np.add.at(link_counts, targets, 1)
            # Links are bidirectional, so route each node's next vector to the blocks it received messages from.
            _set_block_bits(routing_bitmap, row["stripe"] % grid.blocks, targets)
        for local_stripe, stripe_id in enumerate(stripe_ids):
            stripe_slice = slice(
                local_stripe * grid.width, (local_stripe + 1) * grid.width
            )
            yield _build_stripe_batch(
                stripe_id,
                _normalize_vectors(sums[stripe_slice], length),
                routing_bitmap[:, stripe_slice],
                link_counts[stripe_slice],
            )


def _normalize_vectors(sums: np.ndarray, length: int) -> np.ndarray:
    values = sums.astype(np.float64)
    # Use cumsum for a fixed summation order, so results are reproducible across machines.
    norms = np.sqrt(np.cumsum(values * values, axis=1)[:, -1:])
    return (values * (length / np.maximum(norms, 1))).astype(np.int16)


def _unpack_stripes(grid: _Grid, batches: Batches) -> Batches:
    for row in _rows(batches):
        first_node = row["stripe"] * grid.width
        flat_vectors = _decompress_ints(row["vectors"], np.int16).astype(np.int32)
        columns = {
            "node": np.arange(first_node, first_node + grid.width),
            "links": _decompress_ints(row["links"], np.int64),
            "vector": pa.ListArray.from_arrays(
                np.arange(grid.width + 1, dtype=np.int32) * grid.dimensions,
                flat_vectors,
            ),
        }
        yield pa.record_batch(columns).slice(0, grid.nodes - first_node)
