"""Find the candidate edges for each grid cell: the few that can be the nearest to some point in it.

Cells are subdivided recursively, as in a quadtree. A cell's pivot is the vertex nearest to its centre. An edge is
pruned if, for both endpoints, the cell lies entirely on the pivot's side of the plane bisecting endpoint and pivot.
Edges are compared only within their Arrow batch. This can keep extra candidates but never drops a required one,
so no shape or tile has to fit into a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airprox.functions.plane import Rectangle
from airprox.operators.grid import CELL_KEY, overlaps_box
from airprox.operators.staging import repartition_for_parallelism

# Subcells per cell side. Bit `column * PARTS + row` is set if an edge may be the nearest in that subcell.
PARTS = 4

_GLOBE_DEGREES = 512.0
_TILE_DEGREES = 8.0

# A zone's band, and the positions in it, may extend past longitude 180.
_LAST_LONGITUDE = 190


def shortlist_edges(
    edges: DataFrame, cell_degrees: float, bounds: Rectangle
) -> DataFrame:
    """Replicate each edge to the cells where it may be the nearest of its `shape`, with a `parts` subcell bitmask.

    `cell_degrees` must be a power of two. Cells beyond the edge's `reach`, in degrees of arc, and cells outside
    `bounds` are excluded.
    """
    root_edges = edges.selectExpr(
        "*", "-0.5D AS cell_x", "-0.5D AS cell_y", "1L AS parts"
    )
    tile_edges = _refine_shortlists(
        root_edges, _GLOBE_DEGREES, _TILE_DEGREES, 1
    ).filter(overlaps_box(_TILE_DEGREES, *bounds))
    partitioned = repartition_for_parallelism(
        tile_edges, "shape", *CELL_KEY
    ).sortWithinPartitions("shape", *CELL_KEY)
    cell_edges = _refine_shortlists(
        partitioned, _TILE_DEGREES, cell_degrees, PARTS
    ).filter(overlaps_box(cell_degrees, *bounds))
    return cell_edges.selectExpr(
        *edges.columns, "int(cell_x) AS cell_x", "int(cell_y) AS cell_y", "parts"
    )


def _refine_shortlists(
    edges: DataFrame, from_degrees: float, to_degrees: float, subdivisions: int
) -> DataFrame:
    def refine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edge_idx, x, y = _find_candidate_edges(
                batch, from_degrees, to_degrees / subdivisions
            )
            # The search for a nearer edge short-circuits much sooner in random order than in ring order.
            random_rank = np.random.default_rng(0).permutation(len(batch))[edge_idx]
            cell_edge_key = (x // subdivisions * 2**16 + y // subdivisions) * len(
                batch
            ) + random_rank
            _, first_idx, inverse_idx = np.unique(
                cell_edge_key, return_index=True, return_inverse=True
            )
            bitmask = np.bincount(
                inverse_idx, 2 ** (x % subdivisions * subdivisions + y % subdivisions)
            ).astype(np.int64)
            cell_cols = {
                "cell_x": x[first_idx] // subdivisions,
                "cell_y": y[first_idx] // subdivisions,
                "parts": bitmask,
            }
            yield pa.record_batch(
                {
                    **dict(
                        zip(batch.column_names, batch.take(edge_idx[first_idx]).columns)
                    ),
                    **cell_cols,
                }
            )

    return edges.mapInArrow(refine_batches, edges.schema.toNullable())


def _find_candidate_edges(
    batch: pa.RecordBatch, cell_degrees: float, target_degrees: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return edge row indices, each with the x and y of a `target_degrees` cell where the edge may be the nearest."""
    start = _unit_vectors(batch["lat1"], batch["lon1"])
    end = _unit_vectors(batch["lat2"], batch["lon2"])
    chord_length = np.linalg.norm(end - start, axis=0)
    max_distance = np.radians(batch["reach"])
    x = np.asarray(batch["cell_x"])
    y = np.asarray(batch["cell_y"])
    edge_idx = np.arange(len(batch))
    offsets = np.flatnonzero(
        np.r_[
            True, (np.diff(batch["shape"]) != 0) | (np.diff(x) != 0) | (np.diff(y) != 0)
        ]
    )
    x = x[offsets]
    y = y[offsets]
    counts = np.diff(offsets, append=len(batch))

    while cell_degrees > target_degrees and len(edge_idx):
        cell_degrees /= 2
        x = np.r_[2 * x, 2 * x, 2 * x + 1, 2 * x + 1]
        y = np.r_[2 * y, 2 * y + 1, 2 * y, 2 * y + 1]
        edge_idx = np.tile(edge_idx, 4)
        counts = np.tile(counts, 4)
        offsets = np.cumsum(counts) - counts
        cell_idx = np.repeat(np.arange(len(counts)), counts)
        lat = (y + 0.5) * cell_degrees
        lon = (x + 0.5) * cell_degrees
        half_side = np.radians(cell_degrees) / 2
        centre = _unit_vectors(lat, lon).take(cell_idx, axis=1)
        radius = (
            half_side
            * np.hypot(1, np.minimum(1, np.abs(np.cos(np.radians(lat))) + half_side))
        )[cell_idx]

        endpoints = start.take(edge_idx, axis=1), end.take(edge_idx, axis=1)
        cos_angle = (endpoints[0] * centre).sum(axis=0)
        is_pivot = cos_angle == np.maximum.reduceat(cos_angle, offsets)[cell_idx]
        pivot = start.take(
            np.maximum.reduceat(edge_idx * is_pivot, offsets)[cell_idx], axis=1
        )
        curvature_margin = chord_length[edge_idx] ** 2 / 4 + 1e-15
        is_candidate = np.zeros(len(edge_idx), bool)
        for normal in (pivot - vertex for vertex in endpoints):
            is_candidate |= (normal * centre).sum(axis=0) <= radius * np.sqrt(
                (normal * normal).sum(axis=0)
            ) + curvature_margin
        is_candidate &= (
            cos_angle >= 1 - ((max_distance + chord_length)[edge_idx] + radius) ** 2 / 2
        )
        is_candidate &= (
            (np.abs(lat) - cell_degrees / 2 <= 90)
            & (np.abs(lon) - cell_degrees / 2 <= _LAST_LONGITUDE)
        )[cell_idx]

        edge_idx = edge_idx[is_candidate]
        counts = np.bincount(cell_idx[is_candidate], minlength=len(counts))
        x = x[counts > 0]
        y = y[counts > 0]
        counts = counts[counts > 0]
    return edge_idx, np.repeat(x, counts), np.repeat(y, counts)


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
