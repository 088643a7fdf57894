"""Sharded storage for a large affinity matrix. Each packed shard holds all links to a subset of the items.

An affinity matrix grows faster than the ratings it is derived from, so it is aggregated directly into shards and never
shuffled or materialized again. Queries cross-join user blocks with the shards in place.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.numeric import RANK_SCALE
from starsift.kernels.arrays import rebatch_table, serialize_table, unpack_table
from starsift.kernels.links import (
    Links,
    column_dot_products,
    top_contributions,
    masked_matmul,
)
from starsift.kernels.ranking import lookup_indices
from starsift.operators.distribute import Blocks, cross_join_blocks, top_k
from starsift.session import run_concurrently
from starsift.sources.scratch import materialize

# Target number of links per shard.
SHELF_LINKS = 1 << 22
# Target number of requested cells plus weights per user block.
ROWS_PER_BLOCK = 1 << 20

# Sampling stride used to estimate the affinity threshold for each via's top links.
_SAMPLE_STEP = 16
_FRAGMENT_SCHEMA = "_block int, piece binary"


@dataclass(frozen=True, eq=False)
class AffinityShards:
    """An affinity matrix materialized as one row per shard: `n_links`, self-loops in `loops`, other links in `shelf`.

    `names` holds the vias and sorted item IDs that `Links` indices refer to, and each item's shard index.
    """

    packed: DataFrame
    names: Broadcast
    item_type: str

    def count(self) -> int:
        """Return the total number of links."""
        return self.packed.agg(F.sum("n_links")).first()[0] or 0

    def links(self) -> DataFrame:
        """Return the matrix as (via, item_id, affinity) rows. The shards are unpacked on every read."""
        names = self.names

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vias, items, _ = names.value
            for links in (
                Links.unpack(*row) for batch in batches for row in zip(*batch.columns)
            ):
                indexed = rebatch_table(
                    pa.table(
                        [links.rows, links.columns, links.values],
                        ["row", "at", "value"],
                    )
                )
                for rows, columns, values in (
                    part.columns for part in indexed.to_batches()
                ):
                    yield pa.record_batch(
                        {
                            "via": vias.take(rows),
                            "item_id": items.take(columns),
                            "affinity": values,
                        }
                    )

        schema = f"via string, item_id {self.item_type}, affinity double"
        return self.packed.select("shelf", "loops").mapInArrow(unpack, schema)

    def heads(self, depth: int) -> Broadcast:
        """Broadcast up to `depth` of each via's highest-affinity `Links`, excluding self-loops.

        Links are prefiltered by a sampled threshold that about `2 * depth` of them meet, so that not every shard has
        to shuffle its own top `depth`.
        """
        thresholds = np.zeros(len(self.names.value[0]))
        cutoff_rank = 2 * depth // _SAMPLE_STEP + 2
        sampled = (
            self._strongest(cutoff_rank, thresholds, _SAMPLE_STEP)
            .filter(F.col("rank") == cutoff_rank)
            .toArrow()
        )
        thresholds[sampled["via"].to_numpy()] = sampled["affinity"].to_numpy()
        top_links = materialize(
            self._strongest(depth, thresholds, 1).select("cell", "affinity")
        ).toArrow()
        return self.packed.sparkSession.sparkContext.broadcast(
            Links(*map(np.asarray, top_links.columns)).summed()
        )

    def scores_at(self, cells: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the (user_id, item_id) cells reachable from `weights` (user_id, via, weight), with their `score`."""

        def score(
            rows: pa.Table, target_cells: np.ndarray, user_weights: Links, links: Links
        ) -> pa.Table:
            matched_indices, scores = masked_matmul(target_cells, user_weights, links)
            return rows.take(matched_indices).append_column("score", pa.array(scores))

        return self._visit(cells, weights, score, "score double")

    def reasons_for(
        self, listed: DataFrame, weights: DataFrame, hub_links: pa.Table
    ) -> DataFrame:
        """Add the `because_item_id` whose weight makes the largest `contribution` to each (user_id, item_id).

        `weights` must be item weights. Indirect paths through hubs are included, with `hub_links` (via, hub, value)
        as their first hop.
        """
        names = self.names
        endpoints = (
            lookup_indices(hub_links[column], self.names.value[0])
            for column in ("via", "hub")
        )
        broadcast_hub_links = listed.sparkSession.sparkContext.broadcast(
            Links.of(*endpoints, hub_links["value"].to_numpy()).summed()
        )

        def explain(
            rows: pa.Table, target_cells: np.ndarray, user_weights: Links, links: Links
        ) -> pa.Table:
            best = top_contributions(
                target_cells, user_weights, links, broadcast_hub_links.value, RANK_SCALE
            )
            explained = rows.take(best.rows).append_column(
                "because_item_id", names.value[1].take(best.columns)
            )
            return explained.append_column("contribution", pa.array(best.values))

        return self._visit(
            listed,
            weights,
            explain,
            f"because_item_id {self.item_type}, contribution double",
        )

    def _visit(
        self,
        listed: DataFrame,
        weights: DataFrame,
        transform: Callable[..., pa.Table],
        extra_schema: str,
    ) -> DataFrame:
        """Apply `transform(rows, cells, weights, links)` to the `listed` rows of each (user block, shard) pair."""
        spark = listed.sparkSession
        names = self.names
        columns = listed.columns

        def pack_user_block(rows: pa.Table, weight_rows: pa.Table) -> pa.Table:
            (vias, items, _), users = names.value, rows["user_id"].unique()
            user_weights = Links.of(
                lookup_indices(weight_rows["user_id"], users),
                lookup_indices(weight_rows["via"], vias),
                np.array(weight_rows["weight"]),
            )
            cells = Links.of(
                lookup_indices(rows["user_id"], users),
                lookup_indices(rows["item_id"], items),
                np.arange(len(rows)),
            )
            indexed = (
                rows.select(columns)
                .take(cells.values)
                .append_column("_cell", pa.array(cells.cells))
            )
            return pa.table(
                {
                    "listed": [serialize_table(indexed.sort_by("_cell"))],
                    "weights": [user_weights.summed().pack()],
                }
            )

        def apply_transform(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_to_shard = names.value[2]
            for shard, loops, block, user_weights in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                links = Links.unpack(shard).merged(Links.unpack(loops))
                rows = unpack_table(block)
                rows = rows.filter(
                    item_to_shard[rows["_cell"].to_numpy() & 0xFFFFFFFF]
                    == item_to_shard[links.columns[0]]
                )
                transformed = transform(
                    rows.select(columns),
                    rows["_cell"].to_numpy(),
                    Links.unpack(user_weights),
                    links,
                )
                yield from rebatch_table(transformed).to_batches()

        blocks = Blocks.for_load(
            spark,
            sum(run_concurrently(spark, listed.count, weights.count)),
            ROWS_PER_BLOCK,
        )
        by_block = blocks.cogroup(
            listed, weights.select("user_id", "via", "weight"), "user_id"
        )
        user_blocks = materialize(
            by_block.applyInArrow(pack_user_block, "listed binary, weights binary")
        )
        schema = StructType(
            [*listed.schema.toNullable(), *StructType.fromDDL(extra_schema)]
        )
        return cross_join_blocks(
            self.packed.select("shelf", "loops"), user_blocks
        ).mapInArrow(apply_transform, schema)

    def _strongest(self, depth: int, thresholds: np.ndarray, step: int) -> DataFrame:
        broadcast_thresholds = self.packed.sparkSession.sparkContext.broadcast(
            thresholds
        )

        def select_top_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (shard for batch in batches for shard in batch["shelf"]):
                links = Links.unpack(shard).only(slice(None, None, step))
                links = links.only(
                    links.values >= broadcast_thresholds.value[links.rows]
                )
                top_links = links.only(links.places(links.values) < depth)
                yield pa.record_batch(
                    {
                        "via": top_links.rows,
                        "cell": top_links.cells,
                        "affinity": top_links.values,
                    }
                )

        candidates = self.packed.select("shelf").mapInArrow(
            select_top_links, "via bigint, cell bigint, affinity double"
        )
        return top_k(candidates, ["via"], [F.desc("affinity"), "cell"], depth)


def _links_to_fragments(links: DataFrame, names: Broadcast) -> DataFrame:
    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vias, items, item_to_shard = names.value
        for batch in batches:
            cells = lookup_indices(batch["via"], vias), lookup_indices(
                batch["item_id"], items
            )
            indexed = Links.of(*cells, batch["affinity"].to_numpy()).summed()
            yield indexed.pieces(item_to_shard[indexed.columns])

    return links.mapInArrow(split_by_shard, _FRAGMENT_SCHEMA)


def _products_to_fragments(
    left_df: DataFrame, right_df: DataFrame, blocks: Blocks, names: Broadcast
) -> DataFrame:
    def compute_partial_products(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        (_, items, item_to_shard), users = names.value, right_rows["user_id"].unique()
        left, right = (
            Links.of(
                lookup_indices(side["user_id"], users),
                lookup_indices(side["item_id"], items),
                side["value"].to_numpy(),
            )
            for side in (left_rows, right_rows)
        )
        parts = column_dot_products(left, right.summed(), len(users))
        return pa.Table.from_batches(
            [part.pieces(item_to_shard[part.columns]) for part in parts]
        )

    return blocks.cogroup(left_df, right_df, "user_id").applyInArrow(
        compute_partial_products, _FRAGMENT_SCHEMA
    )


def shelve(
    links: DataFrame,
    vias: pa.Array,
    items: pa.Table,
    products: tuple[DataFrame, DataFrame, Blocks] | None = None,
) -> AffinityShards:
    """Materialize the sum of `links` (via, item_id, affinity) and `products` as shards.

    `items` holds every item_id, its corresponding `via`, and an upper bound on its `n_links`. Items with similar link
    counts share a shard, so most users need only a few shards. `products` holds two (user_id, item_id, value) tables,
    which are multiplied and summed over the given user blocks. If it is set, `vias` must start with the items' own
    vias in item_id order.
    """
    items = items.sort_by("item_id")
    n_links = items["n_links"].to_numpy()
    item_to_via = lookup_indices(items["via"], vias)
    order = np.argsort(-n_links, kind="stable")
    item_to_shard = np.empty(len(items), np.int32)
    item_to_shard[order] = n_links[order].cumsum() // SHELF_LINKS
    names = links.sparkSession.sparkContext.broadcast(
        (vias, items["item_id"].combine_chunks(), item_to_shard)
    )

    def sum_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = Links.total(fragment for batch in batches for fragment in batch["piece"])
        is_self_loop = sums.rows == item_to_via[sums.columns]
        packed = {
            "shelf": [sums.only(~is_self_loop).pack()],
            "loops": [sums.only(is_self_loop).pack()],
        }
        yield pa.record_batch({"n_links": [len(is_self_loop)], **packed})

    fragments = _links_to_fragments(links, names)
    fragments = (
        fragments.union(_products_to_fragments(*products, names))
        if products
        else fragments
    )
    by_shard = fragments.repartitionById(
        int(item_to_shard.max()) + 1, "_block"
    ).groupBy("_block")
    packed = materialize(
        by_shard.applyInArrow(
            sum_fragments, "n_links bigint, shelf binary, loops binary"
        )
    )
    return AffinityShards(packed, names, dict(links.dtypes)["item_id"])
