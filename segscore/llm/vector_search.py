"""Exact and graph-based approximate maximum inner product search over embeddings.

Vectors are split into shards of bounded size by descending norm, and queries into blocks. A task holds
one shard and one block at a time, and only each query's top k per shard are shuffled downstream.

Both searches read (vec_id, embedding) tables and ignore other columns. Rows with a null id, a null vector
or a null or non-finite component are dropped. Rows are deduplicated by id, keeping the lexicographically
greatest vector. Vectors with fewer dimensions are zero-padded. Self-matches are excluded, and ties go to the
smaller id. The result has query_id, rank (1-based), vec_id and score, and is empty if either table is empty.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from segscore.functions.constants import constant
from segscore.llm.kernels import norm_scan, pruned_graph
from segscore.llm.kernels.norm_scan import BOUND_TOLERANCE, Matches
from segscore.llm.kernels.pruned_graph import GraphParams
from segscore.llm.kernels.ragged import offsets_from_counts, list_array, padded_matrices
from segscore.operators.ordered import get_top_n_per_group, with_row_number
from segscore.session import materialize
from segscore.sources.output import materialize_to_parquet

SHARD_SIZE = 8192
BLOCK_SIZE = 16_384
# Shards are pruned in at most this many runs. This caps the number of norms in the query plan without affecting results.
MAX_SHARD_RUNS = 1024


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each query's ``k`` highest inner products, or all of them if there are fewer.

    Scores are saturating 64-bit integers if both tables hold integers, and doubles otherwise. The shard with
    the largest norms is scanned first. Its k-th score is a lower bound used to prune the scans of the other
    shards, and to skip shards whose norms are too small to reach it.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    shards = _assign_shards(
        _prepare_vectors(vectors, numeric_type), shard_size, tier=F.lit(0)
    )
    blocks, n_blocks = _assign_query_blocks(
        _prepare_vectors(queries, numeric_type), block_size
    )

    def scan_shard(shard: pa.Table, block: pa.Table) -> Matches:
        shard_matrix, query_matrix = padded_matrices(shard["embedding"], block["query"])
        lower_bounds = block["floor"].fill_null(-math.inf).to_numpy()
        return norm_scan.scan_top_k(
            shard["vec_id"].to_numpy(),
            shard_matrix,
            block["query_id"].to_numpy(),
            query_matrix,
            lower_bounds,
            k,
        )

    initial_probes = blocks.withColumns({"shard": F.lit(0), "floor": F.lit(-math.inf)})
    initial_matches = materialize(
        _search_tiles(
            shards.filter("shard = 0"),
            initial_probes,
            n_blocks,
            scan_shard,
            numeric_type,
        )
    )
    kth_score = F.when(F.count("*") == k, F.min("score").cast("double"))
    queries_with_bounds = blocks.join(
        initial_matches.groupBy("query_id").agg(kth_score.alias("floor")),
        "query_id",
        "left",
    )
    probes = queries_with_bounds.withColumn(
        "shard", F.explode(_candidate_shards(shards))
    )
    return _rank_top_k(
        initial_matches.union(
            _search_tiles(
                shards.filter("shard > 0"), probes, n_blocks, scan_shard, numeric_type
            )
        ),
        k,
    )


def _candidate_shards(shards: DataFrame) -> Column:
    """Return the shards after the first whose norms may be large enough to reach a query's lower bound.

    Norms decrease from shard to shard, so the maximum norm of the first shard in a run bounds the whole run.
    """
    last_shard = _count_shards(shards) - 1
    run_size = max(math.ceil(last_shard / MAX_SHARD_RUNS), 1)
    run_starts = shards.filter(
        (F.col("shard") > 0) & ((F.col("shard") - 1) % run_size == 0)
    )
    max_norms = [
        norm * (1 + BOUND_TOLERANCE)
        for _, norm in run_starts.groupBy("shard").agg(F.max("length")).collect()
    ]
    required_norm = F.nanvl(
        F.zeroifnull(F.try_divide("floor", "query_length")), F.lit(0.0)
    )
    n_runs = F.size(
        F.filter(
            constant(max_norms, "array<double>"), lambda norm: norm >= required_norm
        )
    )
    return F.when(
        n_runs > 0, F.sequence(F.lit(1), F.least(n_runs * run_size, F.lit(last_shard)))
    )


@dataclass(frozen=True)
class GraphIndex:
    """An index with one robust-pruned graph per shard. ``nodes`` is a regular table that can be saved and reloaded.

    Each node is a distinct ``embedding`` in its shard, with the ``vec_ids`` that share it and its ``neighbours``
    as 1-based node numbers. Zero vectors are excluded.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        params: GraphParams = GraphParams(),
        shard_size: int = SHARD_SIZE,
    ) -> "GraphIndex":
        """Index all valid rows. Shards are built in parallel, and the cost is linear in the number of rows."""

        def build_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            unique_vectors, inverse = np.unique(
                *padded_matrices(shard["embedding"]), axis=0, return_inverse=True
            )
            order = np.random.default_rng(0).permutation(len(unique_vectors))
            points = unique_vectors[order]
            node_indices = np.argsort(order)[inverse]
            edges = pruned_graph.build(points, params)
            is_edge = edges < len(points)
            ids = shard["vec_id"].to_numpy()[np.argsort(node_indices, kind="stable")]
            return pa.table(
                {
                    "shard": shard["shard"][: len(points)],
                    "node": np.arange(1, len(points) + 1, dtype=np.int32),
                    "vec_ids": list_array(
                        ids, offsets_from_counts(np.bincount(node_indices))
                    ),
                    "embedding": list_array(
                        points.ravel(), np.arange(len(points) + 1) * points.shape[1]
                    ),
                    "neighbours": list_array(
                        edges[is_edge].astype(np.int32) + 1,
                        offsets_from_counts(is_edge.sum(axis=1)),
                    ),
                }
            )

        schema = "shard int, node int, vec_ids array<long>, embedding array<double>, neighbours array<int>"
        # High-norm outliers would top every query without being on its search path, so limit each graph to one log2 bucket.
        norm_bucket = F.round(
            F.log2(F.least(F.greatest("length", F.lit(1e-150)), F.lit(1e150)))
        ).cast("int")
        shards = _assign_shards(
            _prepare_vectors(vectors, "double", keeps_zero=False),
            shard_size,
            tier=-norm_bucket,
        )
        repartitioned = shards.repartitionById(_count_shards(shards), "shard")
        return cls(
            materialize_to_parquet(
                repartitioned.groupBy("shard").applyInArrow(build_shard, schema)
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = 128,
        block_size: int = BLOCK_SIZE,
    ) -> DataFrame:
        """Return each query's top ``k`` from a beam search of every shard, scored as doubles on the original vectors."""
        blocks, n_blocks = _assign_query_blocks(
            _prepare_vectors(queries, "double", keeps_zero=False), block_size
        )

        def search_shard(shard: pa.Table, block: pa.Table) -> Matches:
            shard = shard.sort_by("node")
            shard_matrix, query_matrix = padded_matrices(
                shard["embedding"], block["query"]
            )
            [neighbours], ids = (
                padded_matrices(shard["neighbours"]),
                shard["vec_ids"].combine_chunks(),
            )
            edges = np.where(
                neighbours > 0, neighbours.astype(np.int64) - 1, len(shard_matrix)
            )
            node_vec_ids = ids.flatten().to_numpy(), offsets_from_counts(
                ids.value_lengths().to_numpy()
            )
            return pruned_graph.search(
                shard_matrix,
                edges,
                node_vec_ids,
                block["query_id"].to_numpy(),
                query_matrix,
                k,
                beam_width,
            )

        probes = blocks.withColumn(
            "shard",
            F.explode(F.sequence(F.lit(0), F.lit(_count_shards(self.nodes) - 1))),
        )
        return _rank_top_k(
            _search_tiles(self.nodes, probes, n_blocks, search_shard, "double"), k
        )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float | None:
    """Return the fraction of pairs in ``exact_df`` that are also in ``approx_df``, or None if ``exact_df`` is empty."""
    hits = exact_df.join(
        approx_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]


def _prepare_vectors(
    rows: DataFrame, numeric_type: str, keeps_zero: bool = True
) -> DataFrame:
    """Drop invalid rows, deduplicate by id and return (vec_id, embedding, length), where length is the L2 norm."""
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numeric_type}>")
    )
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: F.abs(x.cast("double")) < math.inf
    )
    if not keeps_zero:
        is_valid &= F.exists("embedding", lambda x: x != 0)
    deduplicated = (
        typed.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return materialize(deduplicated.withColumn("length", F.sqrt(squared_norm)))


def _assign_shards(vectors: DataFrame, shard_size: int, tier: Column) -> DataFrame:
    """Split each tier into evenly sized shards, ranking by descending norm and ascending id. Assumes few tiers.

    Sharding by rank stops duplicate vectors from overfilling a shard and is independent of input partitioning.
    """
    keys = vectors.select(
        "vec_id", tier.alias("tier"), (-F.col("length")).alias("shortness")
    )
    layouts, first_shard = {}, 0
    for tier_id, n_rows in sorted(keys.groupBy("tier").count().collect()):
        n_shards = math.ceil(n_rows / shard_size)
        layouts[tier_id], first_shard = {
            "first": first_shard,
            "size": math.ceil(n_rows / n_shards),
        }, first_shard + n_shards
    layout = constant(layouts, "map<string, struct<first int, size long>>")[
        F.col("tier").cast("string")
    ]
    shard = (layout["first"] + F.floor((F.col("place") - 1) / layout["size"])).cast(
        "int"
    )
    ranked = with_row_number(keys, "place", ["tier"], ["shortness", "vec_id"])
    return materialize(
        vectors.join(ranked.select("vec_id", shard.alias("shard")), "vec_id")
    )


def _count_shards(shards: DataFrame) -> int:
    return (shards.agg(F.max("shard")).first()[0] or 0) + 1


def _assign_query_blocks(queries: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    n_blocks = max(math.ceil(queries.count() / block_size), 1)
    block = F.pmod(F.xxhash64("query_id"), n_blocks).cast("int")
    return (
        queries.toDF("query_id", "query", "query_length").withColumn("block", block),
        n_blocks,
    )


def _search_tiles(
    shards: DataFrame,
    probes: DataFrame,
    n_blocks: int,
    search_fn: Callable[[pa.Table, pa.Table], Matches],
    score_type: str,
) -> DataFrame:
    """Run ``search_fn`` on every shard with each block of the queries that probe it."""

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return pa.table({})
        matches = search_fn(shard, block)
        return pa.table(
            {
                "query_id": block["query_id"].take(matches.query),
                "vec_id": matches.vec_id,
                "score": matches.score,
            }
        )

    replicated_shards = shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    tiles = replicated_shards.groupBy("shard", "block").cogroup(
        probes.groupBy("shard", "block")
    )
    return tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    top_matches = get_top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_matches.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )
