"""Nearest-neighbour search over zones' daily shapes, without an all-pairs comparison.

Shapes are partitioned into cells around k-means centres, as in an inverted file (IVF) index. Each
zone first searches its own cell to get an upper bound on its neighbours' distances. It then probes
all, or the nearest few, of the cells whose boundary lies within that radius. Large cells are
searched in tiles of bounded size.

With n zones there are n^0.6 cells, so each zone is compared with that many centres and, with 15
probes, about 16 n^0.4 zones. Probing all candidate cells is exact, but approaches all-pairs cost
when the shapes are poorly clustered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from curbcast.columns import ZONE_COL
from curbcast.operators.profiles import SHAPE
from curbcast.session import materialize, repartition_by_keys

# Limits the broadcast cluster centres to a few megabytes.
MAX_CELLS = 16_384
_CELL_EXPONENT = 0.6
_TILE_KEYS = ["cell", "visitor_part", "member_part"]
_MAX_MATRIX_ENTRIES = 2**22
# Floating-point tolerance for squared distances computed from dot products.
_ROUNDING_TOLERANCE = 1e-13


def nearest_zones(
    shapes: DataFrame,
    count: int = 5,
    slack: float = 1.0,
    tile_size: int = 2048,
    probes: int | None = 15,
) -> DataFrame:
    """Find each zone's `count` nearest other zones by Euclidean distance on `shape`.

    Every zone gets neighbours, with exact distances. The search is exact if `probes` is None and
    `slack` is 1. Setting `probes` limits how many other cells each zone searches, so recall drops
    as the number of zones grows. A `slack` above 1 also prunes cells that cannot contain a
    neighbour closer by that factor.
    """
    if slack < 1:
        raise ValueError("The slack can't be less than 1")
    if probes is not None and probes < count:
        raise ValueError(
            "There must be a probe for each peer, as a cell may hold only one zone"
        )
    clustered, centres = _assign_cells(
        shapes.select(col(ZONE_COL).cast("bigint"), SHAPE)
    )

    # Ties are broken by smallest id, so only the first few zones sharing a shape can be neighbours.
    duplicate_rank = row_number().over(Window.partitionBy(SHAPE).orderBy(ZONE_COL))
    members = (
        clustered.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= count + 1)
        .drop("copy")
    )
    search = partial(
        _search_cells, members=materialize(members), count=count, tile_size=tile_size
    )

    same_cell_neighbours = materialize(_keep_nearest(search(clustered), count))
    radii = same_cell_neighbours.filter(col("neighbour_rank") == count).select(
        ZONE_COL, "distance"
    )
    search_radius = coalesce(col("distance") / slack, lit(math.inf)).alias("reach")
    queries = clustered.join(radii, ZONE_COL, "left").select(
        ZONE_COL, SHAPE, "cell", search_radius
    )
    queries = queries.mapInArrow(
        partial(_find_candidate_cells, centres=centres, probes=probes),
        f"{ZONE_COL} bigint, {SHAPE} array<double>, cells array<int>",
    )
    cell_probes = materialize(queries).select(
        ZONE_COL, SHAPE, explode("cells").alias("cell")
    )
    candidates = same_cell_neighbours.drop("neighbour_rank").unionByName(
        search(cell_probes)
    )
    return _keep_nearest(candidates, count)


def _assign_cells(shapes: DataFrame) -> tuple[DataFrame, Broadcast]:
    """Add the index of each shape's nearest centre as `cell`; also return the broadcast centres.

    The centres of empty cells are set to NaN so that they are never probed.
    """
    points = materialize(shapes).withColumn("point", array_to_vector(col(SHAPE)))
    cell_count = min(int(points.count() ** _CELL_EXPONENT), MAX_CELLS)
    if cell_count < 2:
        clustered, centres = points.withColumn("cell", lit(0)), [[0.0]]
    else:
        kmeans = KMeans(
            featuresCol="point", predictionCol="cell", initMode="random", seed=0
        )
        model = kmeans.setK(cell_count).setMaxIter(3).fit(points)
        clustered, centres = model.transform(points), model.clusterCenters()
    clustered = materialize(clustered.drop("point"))
    non_empty_cells = [
        row.cell for row in clustered.select("cell").distinct().collect()
    ]
    centres = np.where(
        np.isin(np.arange(len(centres)), non_empty_cells)[:, None], centres, np.nan
    )
    return clustered, shapes.sparkSession.sparkContext.broadcast(centres)


def _search_cells(
    visitors: DataFrame, members: DataFrame, count: int, tile_size: int
) -> DataFrame:
    """For each query row in `visitors`, find the `count` nearest members in each tile of its cell."""
    sides = {"visitor": visitors, "member": members}
    query_part_counts, member_part_counts = (
        df.groupBy("cell").agg(ceil(F.count("*") / tile_size).alias(f"{side}_parts"))
        for side, df in sides.items()
    )
    part_counts = query_part_counts.join(member_part_counts, "cell")

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(ZONE_COL), col(f"{side}_parts")) + 1
        other_side_salts = explode(sequence(lit(1), col(f"{other_side}_parts")))
        tiled = sides[side].join(part_counts, "cell").withColumn(f"{side}_part", salt)
        tiled = tiled.withColumn(f"{other_side}_part", other_side_salts)
        return repartition_by_keys(
            tiled.select([col(c).alias(c) for c in (*_TILE_KEYS, ZONE_COL, SHAPE)]),
            *_TILE_KEYS,
        )

    def search_tile(query_table: pa.Table, member_table: pa.Table) -> pa.Table:
        return _find_nearest_neighbours(
            query_table, member_table.sort_by(ZONE_COL), count
        )

    return (
        assign_tiles("visitor", "member")
        .groupBy(_TILE_KEYS)
        .cogroup(assign_tiles("member", "visitor").groupBy(_TILE_KEYS))
        .applyInArrow(
            search_tile, f"{ZONE_COL} bigint, neighbour_id bigint, distance double"
        )
    )


def _keep_nearest(candidates: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(ZONE_COL).orderBy("distance", "neighbour_id")
    )
    ranked = candidates.select(
        ZONE_COL, rank.alias("neighbour_rank"), "neighbour_id", "distance"
    )
    return ranked.filter(col("neighbour_rank") <= count)


def _to_matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(shapes).to_numpy().reshape(len(shapes), -1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norms = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * left @ right.T, 0)


def _find_nearest_neighbours(
    visitors: pa.Table, members: pa.Table, count: int
) -> pa.Table:
    query_ids = visitors[ZONE_COL].to_numpy()
    member_ids = members[ZONE_COL].to_numpy()
    if not len(query_ids) or not len(member_ids):
        return pa.table(
            {
                ZONE_COL: query_ids[:0],
                "neighbour_id": member_ids[:0],
                "distance": np.zeros(0),
            }
        )
    query_vectors = _to_matrix(visitors[SHAPE])
    member_vectors = _to_matrix(members[SHAPE])
    sq_distances = _squared_distances(query_vectors, member_vectors)
    # Take one extra candidate, since a zone may match itself, and keep all ties at the threshold.
    kth = min(count, len(member_ids) - 1)
    threshold = np.partition(sq_distances, kth, axis=1)[:, [kth]] + _ROUNDING_TOLERANCE
    rows, columns = np.nonzero(
        (sq_distances <= threshold) & (member_ids != query_ids[:, None])
    )
    distances = np.linalg.norm(query_vectors[rows] - member_vectors[columns], axis=1)
    return pa.table(
        {
            ZONE_COL: query_ids[rows],
            "neighbour_id": member_ids[columns],
            "distance": distances,
        }
    )


def _find_candidate_cells(
    batches: Iterator[pa.RecordBatch], centres: Broadcast, probes: int | None
) -> Iterator[pa.RecordBatch]:
    """Find the nearest other `cells` whose boundary is within each zone's search radius (`reach`)."""
    centre_vectors = centres.value
    if len(centre_vectors) < 2:
        return
    chunk_rows = _MAX_MATRIX_ENTRIES // len(centre_vectors)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            cell_ids = chunk["cell"].to_numpy()[:, None]
            radii = chunk["reach"].to_numpy()[:, None]
            sq_distances = _squared_distances(_to_matrix(chunk[SHAPE]), centre_vectors)
            sq_distance_diffs = sq_distances - np.take_along_axis(
                sq_distances, cell_ids, axis=1
            )
            centre_distances = np.sqrt(
                _squared_distances(centre_vectors[cell_ids[:, 0]], centre_vectors)
                + _ROUNDING_TOLERANCE
            )
            in_radius = (
                sq_distance_diffs <= 2 * centre_distances * radii + _ROUNDING_TOLERANCE
            )
            sq_distances[~in_radius | (np.arange(len(centre_vectors)) == cell_ids)] = (
                np.inf
            )
            nearest = np.argsort(sq_distances, axis=1)[:, :probes]
            is_probed = np.isfinite(np.take_along_axis(sq_distances, nearest, axis=1))
            offsets = np.append(0, np.cumsum(is_probed.sum(axis=1)))
            cells = pa.ListArray.from_arrays(
                offsets, nearest[is_probed].astype(np.int32)
            )
            yield chunk.select([ZONE_COL, SHAPE]).append_column("cells", cells)
