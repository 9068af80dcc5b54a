"""Exact top-k inner product search using a pivot table (LAESA: Mico, Oncina and Vidal, 1994).

Each vector's distances to a few pivots are precomputed. By the triangle inequality, the maximum
difference between a vector's and a query's pivot distances is a lower bound on the distance between them.
Combined with their norms, this gives an upper bound on their inner product. Candidates are scored in
descending bound order until the next bound falls below the current k-th best score.

The vectors nearest to a pivot form its cell, and their distance ranges give a similar bound for the whole cell.
Vectors are quantised to integers first, so scores and ties are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import to_list_array
from pulselake.llm.integer_vectors import (
    ranking_order,
    clamp_score,
    checked_score,
    inner_products,
    to_padded_matrix,
    quantise,
    filter_valid_vectors,
    max_dimension,
)
from pulselake.llm.threshold_search import ScoreWindow
from pulselake.operators.merge import top_n_per_key
from pulselake.operators.sampling import bounded_sample
from pulselake.storage.scratch import Scratch

# Distances are stored in single precision, so bounds are relaxed by this fraction of the magnitudes involved.
_ROUNDING_TOLERANCE = 1e-6
_HIT_TYPE = pa.struct(
    dict.fromkeys(("query_row", "query_id", "vec_id", "score", "excess"), pa.int64())
)


@dataclass(frozen=True)
class CellStats:
    """Per-cell statistics: row count, maximum norm, and minimum and maximum distance to each pivot."""

    sizes: list[int]
    norms: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def in_reach(
        self, query_norm: float, query_distances: np.ndarray, min_score: int | None
    ) -> np.ndarray:
        """Return the cells that could contain a row scoring at least `min_score` against the query."""
        with np.errstate(invalid="ignore"):
            gaps = np.maximum(
                query_distances - self.farthest, self.nearest - query_distances
            ).max(axis=1, initial=0)
        bounds = _score_bounds(query_norm, query_distances, self.norms, gaps)
        return np.flatnonzero(
            (bounds >= (-inf if min_score is None else min_score))
            & np.greater(self.sizes, 0)
        )


@dataclass(frozen=True)
class PivotTable:
    """An index of `pivots`, `cells` and `rows` (columns `row`, `vec_id`, `embedding`, `norm`, `distances`, `cell`)."""

    rows: DataFrame
    pivots: np.ndarray
    cells: CellStats
    scale: int


def build_pivot_table(
    vectors: DataFrame, scale: int = 256, num_pivots: int = 32, sample_size: int = 2048
) -> PivotTable:
    """Index rows of `vec_id` and `embedding`, quantising each component x to floor(`scale` * x).

    Pivots are selected from a sample of at most `sample_size` rows and only affect performance. Sampling is
    by id, so the sample may be empty if many rows share a few ids; without pivots, the bounds use norms only.

    A row is skipped if its id or vector is null, or if any component is null or non-finite. Shorter
    vectors are treated as zero-padded.
    """
    valid_vectors = filter_valid_vectors(vectors)
    sample = bounded_sample(valid_vectors, "vec_id", sample_size).toArrow()["embedding"]
    pivots = _select_pivots(_to_float_matrix(sample, scale), num_pivots)
    rows = _with_pivot_distances(valid_vectors, pivots, scale)
    return PivotTable(rows, pivots, _cells(rows, len(pivots)), scale)


def top_k(
    table: PivotTable,
    queries: DataFrame,
    k: int = 5,
    rows_per_block: int = 8192,
    queries_per_block: int = 4096,
) -> DataFrame:
    """Return the top `k` indexed rows for each query row as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Ties are broken by ascending `vec_id`. Rows with the query's own id are excluded, and a query may have fewer
    than `k` candidates. Duplicate rows count separately, both as queries and as candidates. Queries that
    are not valid for indexing return no rows. The job fails if a score in the result overflows 64 bits.

    Cells are split into blocks, so neither side is broadcast or has to fit in memory. Each query first searches one
    block of its own cell, then probes only the cells whose upper bound is at least the k-th score found there.
    """
    scratch = Scratch(queries.sparkSession)
    cells = table.cells
    query_rows = _with_pivot_distances(
        filter_valid_vectors(queries), table.pivots, table.scale
    )
    num_blocks = _lookup_by_cell(
        [max(ceil(size / rows_per_block), 1) for size in cells.sizes]
    )
    rows, query_rows = (
        df.withColumn("block", F.pmod(F.hash("row"), num_blocks))
        for df in (table.rows, query_rows)
    )

    def search(probes: DataFrame) -> DataFrame:
        return _search_blocks(probes, rows, table, k, queries_per_block)

    @F.arrow_udf("ARRAY<INT>")
    def find_candidate_cells(
        norms: pa.Array, distances: pa.Array, min_scores: pa.Array
    ) -> pa.Array:
        candidate_cells = map(
            cells.in_reach,
            norms.to_numpy(),
            to_padded_matrix(distances),
            min_scores.to_pylist(),
        )
        return to_list_array(
            [cell_ids.astype(np.int32) for cell_ids in candidate_cells]
        )

    initial_hits = scratch.keep(
        search(query_rows.withColumn("floor", F.lit(None).cast("long")))
    )
    min_score = F.when(
        (F.count("*") == k) & (F.min("excess") >= 0), F.min("score")
    ).alias("floor")
    min_scores = initial_hits.groupBy(F.expr("query_row AS row")).agg(min_score)
    routed_queries = scratch.keep(
        query_rows.join(min_scores, "row", "left").withColumn(
            "cells", find_candidate_cells("norm", "distances", "floor")
        )
    )
    probes = routed_queries.selectExpr(
        "* EXCEPT (cell, block, cells)",
        "array(cell, block) AS home",
        "explode(cells) AS cell",
    )
    probes = probes.withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    hits = initial_hits.unionByName(
        search(probes.filter("home <> array(cell, block)").drop("home"))
    )
    top_hits = top_n_per_key(hits, ["query_row"], ranking_order(), k).withColumnRenamed(
        "place", "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", checked_score().alias("score"))


class Block:
    """An in-memory block of pivot table rows."""

    def __init__(self, rows: pa.Table, scale: int, dimension: int = 0):
        self.ids = rows["vec_id"].to_numpy()
        self.norms = rows["norm"].to_numpy()
        self.vectors = quantise(rows["embedding"], scale, dimension)
        self.distances = np.ascontiguousarray(to_padded_matrix(rows["distances"]).T)

    def fill(self, window: ScoreWindow, queries: "Block", query_index: int) -> int:
        """Fill `window` with the top rows for the query at `query_index`, and return the number of rows scored."""
        query_distances = queries.distances[:, query_index]
        with np.errstate(invalid="ignore"):
            gaps = np.abs(self.distances - query_distances[:, None]).max(
                axis=0, initial=0
            )
        bounds = _score_bounds(
            queries.norms[query_index], query_distances, self.norms, gaps
        )
        order = np.argsort(-bounds)
        order = order[self.ids[order] != queries.ids[query_index]]
        negated_bounds, num_scored = -bounds[order], 0
        # A row whose bound equals the k-th score could still win the tie-break.
        while num_scored < (
            stop := np.searchsorted(negated_bounds, -_as_float(window.floor), "right")
        ):
            batch = order[num_scored : min(8 * (num_scored + 8 * window.size), stop)]
            window.offer(
                inner_products(
                    self.vectors.take(batch, axis=0), queries.vectors[query_index]
                ),
                self.ids[batch],
            )
            num_scored += len(batch)
        return num_scored


def _search_blocks(
    probes: DataFrame,
    rows: DataFrame,
    table: PivotTable,
    k: int,
    queries_per_block: int,
) -> DataFrame:
    """Return each query's top hits in every block it probes. Hot blocks are replicated across tasks to limit skew."""

    def iter_hits(queries: pa.Table, candidates: pa.Table) -> Iterator[tuple]:
        dimension = max_dimension(queries["embedding"], candidates["embedding"])
        query_block = Block(queries, scale, dimension)
        candidate_block = Block(candidates, scale, dimension)
        for query_index, query in enumerate(
            queries.select(["row", "vec_id", "floor"]).to_pylist()
        ):
            candidate_block.fill(
                window := ScoreWindow(
                    k, -inf if query["floor"] is None else query["floor"]
                ),
                query_block,
                query_index,
            )
            yield from (
                (query["row"], query["vec_id"], vec_id, *clamp_score(score))
                for score, vec_id in window.best
            )

    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        hits = (
            [*iter_hits(queries, candidates)]
            if len(queries) and len(candidates) and k > 0
            else []
        )
        return pa.Table.from_struct_array(pa.array(hits, _HIT_TYPE))

    max_probes_by_cell = dict(
        probes.groupBy("cell", "block")
        .count()
        .groupBy("cell")
        .agg(F.max("count"))
        .collect()
    )
    num_salts = _lookup_by_cell(
        [
            ceil(max_probes_by_cell.get(cell, 0) / queries_per_block)
            for cell in range(len(table.cells.sizes))
        ]
    )
    left = probes.withColumn("share", F.pmod(F.xxhash64("row"), num_salts).cast("int"))
    right = rows.filter(num_salts > 0).withColumn(
        "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    group_keys = ["cell", "block", "share"]
    scale = table.scale
    schema = ", ".join(f"{field.name} BIGINT" for field in _HIT_TYPE)
    return (
        left.groupBy(*group_keys)
        .cogroup(right.groupBy(*group_keys))
        .applyInArrow(search_block, schema)
    )


def _score_bounds(
    query_norm: float, query_distances: np.ndarray, norms: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Compute upper bounds on a query's scores from the pivot distance `gaps`. A bound is infinite on overflow."""
    with np.errstate(over="ignore", invalid="ignore"):
        min_distances = (
            gaps
            - _ROUNDING_TOLERANCE
            * (query_norm + norms + query_distances.max(initial=0))
        ).clip(0)
        bounds = (
            (1 + _ROUNDING_TOLERANCE) * (np.square(query_norm) + norms**2)
            - min_distances**2
        ) / 2
    return np.where(np.isfinite(bounds), bounds, inf)


def _as_float(score: int | float) -> float:
    """Convert a score to a float for comparison with bounds. Scores outside the double range map to a lower value."""
    return -inf if score < -1e300 else float(min(score, 1e300))


def _with_pivot_distances(rows: DataFrame, pivots: np.ndarray, scale: int) -> DataFrame:
    """Add `norm`, pivot `distances`, `cell` and a unique `row` id, and materialize the result."""

    @F.arrow_udf("norm DOUBLE, distances ARRAY<FLOAT>, cell INT")
    def compute_distances(embeddings: pa.Array) -> pa.Array:
        points = _to_float_matrix(embeddings, scale, pivots.shape[1])
        distances = np.empty((len(points), len(pivots)), np.float32)
        with np.errstate(over="ignore", invalid="ignore"):
            norms = np.linalg.norm(points, axis=1)
            for index, pivot in enumerate(
                np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
            ):
                distances[:, index] = np.linalg.norm(points - pivot, axis=1)
        cells = (
            distances.argmin(axis=1) if len(pivots) else np.zeros(len(points))
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [norms, to_list_array(distances), cells], ["norm", "distances", "cell"]
        )

    with_distances = rows.select(
        "*",
        F.monotonically_increasing_id().alias("row"),
        compute_distances("embedding").alias("measures"),
    )
    return Scratch(rows.sparkSession).keep(
        with_distances.selectExpr("* EXCEPT (measures)", "measures.*")
    )


def _cells(rows: DataFrame, num_pivots: int) -> CellStats:
    num_cells = max(num_pivots, 1)
    distances = [F.col("distances")[pivot] for pivot in range(num_pivots)]
    cells = CellStats(
        [0] * num_cells, np.zeros(num_cells), *np.zeros((2, num_cells, num_pivots))
    )
    distance_ranges = [
        F.array(*map(agg_func, distances)) for agg_func in (F.min, F.max)
    ]
    for cell, *stats in (
        rows.groupBy("cell")
        .agg(F.count("*"), F.max("norm"), *distance_ranges)
        .collect()
    ):
        (
            cells.sizes[cell],
            cells.norms[cell],
            cells.nearest[cell],
            cells.farthest[cell],
        ) = stats
    return cells


def _lookup_by_cell(values: list[int]) -> Column:
    return F.get(F.lit(values), "cell")


def _to_float_matrix(
    embeddings: pa.Array | pa.ChunkedArray, scale: int, dimension: int = 0
) -> np.ndarray:
    """Return the quantised vectors as a float64 matrix, which is precise enough for distances."""
    with np.errstate(over="ignore"):
        return np.floor(
            to_padded_matrix(embeddings, dimension).astype(np.float64) * scale
        )


def _select_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the point farthest from the origin.

    Well-separated pivots give the tightest bounds. Points too large for single precision give none and are excluded.
    """
    points = points[np.abs(points).max(axis=1, initial=0) < 1e30]
    pivot_indices = []
    min_distances = np.linalg.norm(points, axis=1)
    for _ in range(min(num_pivots, len(points))):
        pivot_indices.append(min_distances.argmax())
        distances = np.linalg.norm(points - points[pivot_indices[-1]], axis=1)
        min_distances = (
            np.minimum(min_distances, distances)
            if len(pivot_indices) > 1
            else distances
        )
    return points[pivot_indices]
