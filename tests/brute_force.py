"""Pure Python reference implementations of the operators, and a small test data generator."""

import random
from collections import Counter
from itertools import combinations


def count_subsets(baskets, weights=None) -> Counter:
    """Count every non-empty subset of each basket, keyed by its sorted items."""
    counts = Counter()
    for basket, weight in zip(baskets, weights or [1] * len(baskets)):
        items = sorted(set(basket))
        for size in range(1, len(items) + 1):
            for subset in combinations(items, size):
                counts[subset] += weight
    return counts


def frequent(baskets, min_count, weights=None) -> dict:
    return {
        items: n
        for items, n in count_subsets(baskets, weights).items()
        if n >= min_count
    }


def generate_rules(itemsets: dict) -> list[tuple[list, object, float]]:
    return [
        (antecedent, consequent, freq / itemsets[tuple(antecedent)])
        for items, freq in itemsets.items()
        for consequent in items
        if (antecedent := [item for item in items if item != consequent])
    ]


def offers(basket, rules) -> list[tuple[object, float]]:
    """Return the consequent and confidence of each matching rule, highest confidence first."""
    matches = [
        (item, confidence)
        for antecedent, item, confidence in rules
        if set(antecedent) <= set(basket) and item not in basket
    ]
    return sorted(matches, key=lambda match: (-match[1], match[0]))


def complete_basket(basket, rules, max_steps) -> list[tuple[int, object, float]]:
    basket, accepted = list(basket), []
    while len(accepted) < max_steps and (ranked := offers(basket, rules)):
        accepted.append((len(accepted) + 1, *ranked[0]))
        basket.append(ranked[0][0])
    return accepted


def compute_closure(basket, rules) -> dict:
    """Apply the rules until a fixed point and return the step at which each item was added."""
    step_by_item, step = {}, 1
    while new_items := {item for item, _ in offers([*basket, *step_by_item], rules)}:
        step_by_item |= dict.fromkeys(new_items, step)
        step += 1
    return step_by_item


def random_baskets(
    seed: int, n: int, n_items: int = 10, longest: int = 7
) -> list[list[int]]:
    """Generate baskets, some empty, with skewed item frequencies and ids starting at -2."""
    rng = random.Random(seed)
    items = rng.sample(range(-2, n_items - 2), n_items)
    weights = [1 / (rank + 1) for rank in range(n_items)]
    samples = (rng.choices(items, weights, k=rng.randint(0, longest)) for _ in range(n))
    return [list(dict.fromkeys(sample)) for sample in samples]
