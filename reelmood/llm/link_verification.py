"""Exact components among candidates for near duplicates, without listing the pairs of a group.

Candidates come in neighbourhoods, each named after one of its nodes, the pivot. A task takes a tile of
bounded size and returns a spanning forest of the true links in it. A neighbourhood larger than a tile is
dealt over several, each with the pivot, which settles a group of close copies in linear work. Nodes that
could still link different components after that are compared tile against tile, so no link is lost.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from reelmood.llm.chunks import expand_ranges, map_texts, lengths_to_offsets
from reelmood.llm.components import connected_components
from reelmood.llm.joins import materialize_lookup_table
from reelmood.llm.shingles import build_exact_shingle_sets, build_hashed_shingle_sets
from reelmood.sources.scratch import materialize


@dataclass(frozen=True)
class JaccardVerifier:
    """Links texts whose shingle sets have a Jaccard similarity of at least ``threshold``."""

    shingle_words: int
    threshold: Fraction
    tile_bytes: int

    def components(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Run ``connected_components`` on the verified edges within neighbourhoods, returning ``node`` and ``root``.

        ``members`` has ``pivot``, ``node``, ``n_bytes`` and ``n_shingles``, and ``texts`` has ``node`` and ``text``.
        """
        tile_counts = members.groupBy("pivot").agg(
            self._tiles(F.sum("n_bytes")).alias("tiles")
        )
        oversized_pivots = materialize_lookup_table(
            tile_counts.where("tiles > 1"), "crowded-neighbourhoods"
        )
        with_tile_counts = members.join(oversized_pivots, "pivot", "left").fillna(
            {"tiles": 1}
        )
        all_tile_ids = sequence(lit(0), col("tiles") - 1)
        tile_ids = when(col("node") == col("pivot"), all_tile_ids).otherwise(
            array(_assign_tile(col("tiles")))
        )
        roots = connected_components(
            self._links(
                with_tile_counts.select(
                    "pivot", "node", explode(tile_ids).alias("tile")
                ),
                texts,
            )
        )
        if oversized_pivots.isEmpty():
            return roots

        member_roots = members.join(oversized_pivots, "pivot", "left_semi").join(
            materialize_lookup_table(roots, "roots"), "node", "left"
        )
        member_roots = materialize(
            member_roots.withColumn("root", coalesce("root", "node")), "crowded-members"
        )
        pivot_status = member_roots.groupBy("pivot").agg(
            (F.min("root") < F.max("root")).alias("is_divided")
        )
        unresolved_pivots = materialize_lookup_table(
            pivot_status.where("is_divided"), "divided-neighbourhoods"
        )
        if unresolved_pivots.isEmpty():
            return roots

        unresolved_members = member_roots.join(unresolved_pivots, "pivot", "left_semi")
        candidates = unresolved_members.join(
            self._closed_nodes(unresolved_members, texts), "node", "left_anti"
        )
        cross_tile_edges = materialize(
            self._links(self._tile_pairs(candidates), texts), "late-links"
        )
        if cross_tile_edges.isEmpty():
            return roots
        return connected_components(
            cross_tile_edges.unionByName(roots.toDF("node", "other"))
        )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Traverse a tile's verified edges and link each ``node`` to the smallest node in its component."""
        tile = tile.sort_by("node")
        shingles, offsets = build_exact_shingle_sets(
            tile["text"].combine_chunks(), self.shingle_words
        )
        sizes = np.diff(offsets)
        doc_freqs = np.bincount(shingles)
        # Only shingles found in multiple texts can contribute to an overlap, so their count is an upper bound on it.
        is_shared = doc_freqs[shingles] > 1
        shingles, offsets = shingles[is_shared], lengths_to_offsets(is_shared)[offsets]
        n_shared = np.diff(offsets)
        in_query = np.zeros(len(doc_freqs), bool)

        def find_neighbours(query: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[
                self._is_similar(
                    np.minimum(n_shared[query], n_shared[candidates]),
                    sizes[query] + sizes[candidates],
                )
            ]
            query_shingles = shingles[offsets[query] : offsets[query + 1]]
            in_query[query_shingles] = True
            hits = in_query[
                shingles[expand_ranges(offsets[candidates], n_shared[candidates])]
            ]
            in_query[query_shingles] = False
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(n_shared[candidates])[:-1], dtype=np.int64
            )
            return candidates[
                self._is_similar(overlaps, sizes[query] + sizes[candidates])
            ]

        roots = np.arange(len(sizes))
        is_pending = self._is_similar(n_shared, sizes + n_shared) & (sizes > 0)
        for root in range(len(sizes)):
            stack = [root] if is_pending[root] else []
            is_pending[root] = False
            while stack and is_pending.any():
                neighbours = find_neighbours(stack.pop(), np.flatnonzero(is_pending))
                roots[neighbours], is_pending[neighbours] = root, False
                stack += neighbours.tolist()
        nodes = tile["node"].to_numpy()
        is_linked = roots != np.arange(len(sizes))
        return pa.table({"node": nodes[is_linked], "other": nodes[roots[is_linked]]})

    def _is_similar[Number: (np.ndarray, Column)](
        self, overlap: Number, size_sum: Number
    ) -> Number:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def _tiles(self, n_bytes: Column) -> Column:
        return ceil(n_bytes / self.tile_bytes)

    def _links(self, tile_assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute the spanning forest edges of each (``pivot``, ``tile``) group."""
        tiles = tile_assignments.join(texts, "node").groupBy("pivot", "tile")
        return tiles.applyInArrow(
            lambda tile: self.spanning_links(tile), "node bigint, other bigint"
        )

    def _closed_nodes(self, member_roots: DataFrame, texts: DataFrame) -> DataFrame:
        """Find nodes that share too few shingles with other components to link to them, e.g. only one passage."""

        def hash_shingles(chunk: pa.Array) -> pa.Array:
            hashes, offsets = build_hashed_shingle_sets(chunk, self.shingle_words)
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), hashes.view(np.int64)
            )

        shingle = explode_outer(
            map_texts(hash_shingles, col("text"), "array<bigint>")
        ).alias("shingle")
        nodes = texts.join(
            member_roots.select("node", "root", "n_shingles").distinct(), "node"
        )
        node_shingles = nodes.select("node", "root", "n_shingles", shingle)
        shingle_status = node_shingles.groupBy("shingle").agg(
            (F.min("root") < F.max("root")).alias("is_common")
        )
        common_shingles = materialize_lookup_table(
            shingle_status.where("is_common").select("shingle"), "common-shingles"
        )
        # Hash collisions can only lower this count, so they never cause a node to be pruned incorrectly.
        exclusive_counts = (
            node_shingles.join(common_shingles, "shingle", "left_anti")
            .groupBy("node", "n_shingles")
            .count()
        )
        max_overlap = col("n_shingles") - col("count")
        prunable_nodes = exclusive_counts.where(
            ~self._is_similar(max_overlap, col("n_shingles") + max_overlap)
        )
        return materialize_lookup_table(prunable_nodes.select("node"), "closed-nodes")

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Assign tiles so any two members of a neighbourhood share one, unless both are in its largest component."""
        component_sizes = members.groupBy("pivot", "root").agg(
            F.sum("n_bytes").alias("n_bytes")
        )
        layouts = component_sizes.groupBy("pivot").agg(
            max_by("root", "n_bytes").alias("main_root"),
            self._tiles(F.sum("n_bytes") - F.max("n_bytes")).alias("outer_tiles"),
            self._tiles(F.max("n_bytes")).alias("main_tiles"),
        )
        with_layout = members.join(
            materialize_lookup_table(layouts.where("outer_tiles > 0"), "tile-layouts"),
            "pivot",
        )
        outer_tiles = col("outer_tiles")
        main_tiles = col("main_tiles")
        is_main = expr("root = main_root")
        own_tile = when(is_main, outer_tiles + _assign_tile(main_tiles)).otherwise(
            _assign_tile(outer_tiles)
        )
        other_tile = explode(
            sequence(lit(0), outer_tiles + when(is_main, 0).otherwise(main_tiles) - 1)
        )
        tile_pairs = with_layout.select(
            "pivot", "node", own_tile.alias("own"), other_tile.alias("partner")
        )
        pair_id = shiftleft(least("own", "partner"), 32) + greatest("own", "partner")
        return tile_pairs.select("pivot", "node", pair_id.alias("tile"))


def _assign_tile(n_tiles: Column) -> Column:
    return pmod(xxhash64("node"), n_tiles)
