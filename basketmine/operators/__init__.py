"""Operators: DataFrame-to-DataFrame transformations.

Operators share the schemas below. Items may be of any orderable type.

=========  ==============================================================================
baskets    ``items`` (distinct, non-null); ``basket_id`` for per-basket results;
           optional ``weight``, the number of baskets the row represents
ranked     ``item``, ``freq`` and ``rank`` (0 for the most frequent item)
itemsets   ``items`` (sorted ascending) and ``freq``
rules      ``antecedent`` (sorted ascending), ``consequent`` and ``confidence``
=========  ==============================================================================

Operators that accept ``by`` process each group independently. Grouping columns must be non-null.
"""
