"""Partitions blocks of documents into tiles of bounded size, and computes the resulting row count in advance.

A block is defined by its members ``(crowd, component, node, n_shingles)``, where ``crowd`` is the block id. Each pair
of a block's tiles is compared in one *cell*, unless both belong to its largest (``major``) component.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.joins import lookup

MEMBER_COLUMNS = ("crowd", "component", "node", "n_shingles")

# Fixed cost added to each document's shingle count, so that the number of documents per tile is also bounded.
_DOCUMENT_OVERHEAD = 300


@dataclass(frozen=True)
class Tiling:
    """Plans tiles of about ``load`` shingles each, using ``tasks`` tasks."""

    load: int
    tasks: int

    def layouts(self, members: DataFrame, *extra_keys: str) -> DataFrame:
        """Return the tile counts of each multi-component block, and the total ``n_rows`` in its cells.

        A block that fits in one tile has no major component, so it needs only a single cell.
        """
        component_loads = members.groupBy(*extra_keys, "crowd", "component").agg(
            F.expr(f"sum(n_shingles + {_DOCUMENT_OVERHEAD}) AS load"),
            F.expr("count(*) AS size"),
        )
        block_totals = component_loads.groupBy(*extra_keys, "crowd").agg(
            F.expr(
                f"if(sum(load) > {self.load}, max(struct(load, component, size)), NULL) AS largest"
            ),
            F.expr("sum(load) AS total_load"),
            F.expr("sum(size) AS n_members"),
            F.expr("count(*) AS n_components"),
        )
        tile_counts = block_totals.filter("n_components > 1").withColumns(
            {
                "major_tiles": F.expr(f"ceil(zeroifnull(largest.load) / {self.load})"),
                "minor_tiles": F.expr(
                    f"ceil((total_load - zeroifnull(largest.load)) / {self.load})"
                ),
            }
        )
        n_rows_expr = "n_members * minor_tiles + (n_members - zeroifnull(largest.size)) * major_tiles AS n_rows"
        return tile_counts.selectExpr(
            *extra_keys,
            "crowd",
            "largest.component AS major",
            "major_tiles",
            "minor_tiles",
            n_rows_expr,
        )

    def cells(self, members: DataFrame) -> DataFrame:
        """Return ``(cell, component, node)``, replicating each member once per tile it must be compared with."""
        tile_pairs = lookup(
            members, self.layouts(members).coalesce(self.tasks), "crowd", "inner"
        ).selectExpr(
            "crowd",
            "component",
            "node",
            "if(component = major, minor_tiles + pmod(hash(node), major_tiles), pmod(hash(node), minor_tiles)) AS tile",
            "explode(sequence(0, minor_tiles + if(component = major, 0, major_tiles) - 1)) AS other",
        )
        return tile_pairs.selectExpr(
            "struct(crowd, least(tile, other), greatest(tile, other)) AS cell",
            "component",
            "node",
        )
