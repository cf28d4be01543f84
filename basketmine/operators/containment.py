"""Set-containment join that matches patterns, such as rule antecedents, to baskets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, array_union, get, reverse

from basketmine.execution import Lookup
from basketmine.functions.sets import array_literal, subset_sql
from basketmine.operators.baskets import item_type
from basketmine.operators.items import item_counts, most_frequent

# Number of most frequent items to avoid as join keys. All other items are treated as equally rare.
_LARGE_BASKET_ITEMS = 128


@dataclass(frozen=True)
class PatternIndex:
    """Patterns keyed by their least frequent item, which turns containment into an equi-join.

    A basket is compared only with patterns whose join key it contains, once per pattern. Popular
    items appear in thousands of patterns but are rarely chosen as the join key.
    """

    lookup: Lookup
    by: Sequence[str] = ()

    @classmethod
    def of(
        cls, patterns: DataFrame, items_col: str, by: Sequence[str] = ()
    ) -> "PatternIndex":
        """Index the non-empty itemsets in ``items_col`` for matching within each ``by`` group."""
        counts = item_counts(patterns.selectExpr(f"{items_col} AS items"))
        hot_items = most_frequent(counts, _LARGE_BASKET_ITEMS).to_pylist()
        hot_items = array_literal(hot_items, item_type(patterns, items_col))
        rarest_first = reverse(
            array_union(array_intersect(hot_items, items_col), items_col)
        )
        keyed = patterns.withColumn("_probes", rarest_first).withColumn(
            "_key", get("_probes", 0)
        )
        return cls(Lookup.of(keyed), by)

    def join_to(
        self, baskets: DataFrame, how: str = "inner", condition: str = "true"
    ) -> DataFrame:
        """Join each basket to the patterns in its ``items`` that satisfy the SQL ``condition``.

        With ``how="left"``, unmatched rows are kept with null pattern columns, so a per-basket
        aggregation does not need a second join to restore unmatched baskets.
        """
        exploded = baskets.selectExpr("*", "explode_outer(items) AS _key")
        join_condition = f"{subset_sql('_probes', 'items', skip=1)} AND ({condition})"
        matches = self.lookup.join_to(exploded, [*self.by, "_key"], how, join_condition)
        return matches.drop("_key", "_probes")
