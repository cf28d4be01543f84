"""Market-basket analytics on PySpark: frequent itemsets, association rules and recommendations."""

from basketmine.operators.baskets import as_baskets
from basketmine.operators.mining import Model, frequent_itemsets, mine
from basketmine.operators.recommend import RuleSet, match_rules, recommend
from basketmine.operators.rules import all_rules, confident_rules
from basketmine.session import build_session
from basketmine.sources.text import read_baskets, write_itemsets, write_recommendations

__all__ = [
    "Model",
    "RuleSet",
    "all_rules",
    "as_baskets",
    "build_session",
    "confident_rules",
    "frequent_itemsets",
    "match_rules",
    "mine",
    "read_baskets",
    "recommend",
    "write_itemsets",
    "write_recommendations",
]
