"""Vectorized counting kernels that run on a bounded batch of baskets inside one Spark task.

SQL would need a row per matching (basket, itemset) pair, which is hundreds of rows per basket.
With one bitmap per item, one machine instruction tests 64 baskets. Baskets are passed as Arrow
list arrays of distinct, non-null items.
"""

import itertools
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate size limit for intermediate arrays, in 64-bit words.
_WORKING_WORDS = 1 << 20
# Approximate number of items per chunk when indexing baskets for pair counting.
_RUN_ITEMS = 1 << 18


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy())


def parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each flattened item."""
    return np.repeat(np.arange(len(lists)), _lengths(lists))


def _encode_items(lists: pa.ListArray, items: pa.Array) -> np.ndarray:
    """Encode each flattened item as its index in ``items``, or -1 if not found."""
    return pc.index_in(lists.flatten(), items).fill_null(-1).to_numpy().astype(np.int64)


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    """Return the mask for each bit position within its 64-bit word."""
    return np.uint64(1) << (positions & 63).astype(np.uint64)


def find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and bit position of each set bit, in that order."""
    bitmap_idx, word_idx = bitmaps.nonzero()
    bit_idx = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little")
    )
    return bitmap_idx[bit_idx >> 6], 64 * word_idx[bit_idx >> 6] + (bit_idx & 63)


def _build_item_bitmaps(
    baskets: pa.ListArray, weights: np.ndarray, items: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return one bitmap of 64-bit words per item, and the weight of a set bit in each word.

    A basket gets one bit for each power of two in its weight, which may be negative. All bits in
    a word have the same weight, so a weighted count is a population count and a dot product.
    """
    bit_to_basket = [np.empty(0, np.int64)]
    word_weights = []
    for sign in (1, -1):
        magnitude = np.maximum(sign * weights, 0)
        for power in range(int(magnitude.max(initial=0)).bit_length()):
            basket_idx = np.flatnonzero(magnitude >> power & 1)
            bit_to_basket += [basket_idx, np.full(-len(basket_idx) % 64, -1)]
            word_weights += [sign << power] * ((len(basket_idx) + 63) // 64)
    bit_to_basket = np.concatenate(bit_to_basket)
    aligned_baskets = baskets.take(pa.array(bit_to_basket, mask=bit_to_basket < 0))
    codes = _encode_items(aligned_baskets, items)
    codes, positions = codes[codes >= 0], parent_indices(aligned_baskets)[codes >= 0]
    bitmaps = np.zeros((len(items), len(word_weights)), np.uint64)
    np.bitwise_or.at(
        bitmaps.reshape(-1),
        codes * len(word_weights) + (positions >> 6),
        _bit_mask(positions),
    )
    return bitmaps, np.array(word_weights, np.int64)


def split_groups(
    rows: pa.Table | pa.RecordBatch, by: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table | pa.RecordBatch]]:
    """Group by the ``by`` columns and yield each group's key and rows."""
    if by:
        indexed_keys = pa.table(
            {**{key: rows[key] for key in by}, "_row": np.arange(len(rows))}
        )
        groups = indexed_keys.group_by(list(by), use_threads=False).aggregate(
            [("_row", "list")]
        )
        for key, row_idx in zip(groups.select(by).to_pylist(), groups["_row_list"]):
            yield tuple(key.values()), rows.take(row_idx.values)
    elif len(rows):
        yield (), rows


class ItemIndex:
    """A hash index on a null-free table whose unique key is the ``by`` columns plus ``item``."""

    def __init__(self, table: pa.Table, by: Sequence[str] = ()):
        self._values = [
            pd.Index(table[key].unique().to_pandas()) for key in [*by, "item"]
        ]
        self._rows = pd.Index(self._keys([table[key] for key in [*by, "item"]]))

    def find(
        self, baskets: pa.ListArray, group_columns: Sequence[pa.Array] = ()
    ) -> np.ndarray:
        """Return the table row index of each flattened basket item, or -1 if not found."""
        columns = [column.take(parent_indices(baskets)) for column in group_columns]
        return self._rows.get_indexer(self._keys([*columns, baskets.flatten()]))

    def _keys(self, columns: Sequence[pa.Array]) -> np.ndarray:
        keys = np.zeros(len(columns[0]), np.int64)
        for values, column in zip(self._values, columns):
            keys *= len(values) + 1
            codes = values.get_indexer(column.drop_null().to_pandas())
            keys[np.asarray(column.is_valid(), bool)] += codes + 1
        return keys


class RevenueConstraint(NamedTuple):
    """Requires an itemset's count times (``base`` + the sum of its prices) to reach ``target``.

    ``prices`` holds the price of each flattened basket item.
    """

    prices: np.ndarray
    base: float
    target: float


def frequent_subsets(
    baskets: pa.ListArray,
    weights: np.ndarray,
    min_count: int,
    max_size: float,
    share: slice = slice(0, None, 1),
    goal: RevenueConstraint | None = None,
) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
    """Yield chunks of itemsets of up to ``max_size`` items that reach ``min_count``, with counts.

    Uses a batched depth-first search that extends each itemset with the last items of its later
    siblings (Eclat; Zaki, 2000). ``share`` partitions the search space by first item; the empty
    itemset belongs to the partition that starts at 0. Items are ordered by ascending frequency.
    With a ``goal`` they are ordered by ascending value instead, and a branch is pruned if its
    revenue upper bound, which includes all later siblings, is below the target.
    """

    def decode_itemsets(itemsets: np.ndarray) -> pa.ListArray:
        offsets = np.arange(len(itemsets) + 1, dtype=np.int32) * itemsets.shape[1]
        return pa.ListArray.from_arrays(offsets, items.take(itemsets.ravel()))

    def extend_itemsets(itemsets, bitmaps, freq, n_later_siblings, active_idx):
        yield decode_itemsets(itemsets[active_idx]), freq[active_idx]
        active_idx = active_idx[n_later_siblings[active_idx] > 0]
        if itemsets.shape[1] >= max_size or not len(active_idx):
            return
        chunk_ids = (
            n_later_siblings[active_idx].cumsum()
            * (bitmaps.shape[1] + itemsets.shape[1])
            // _WORKING_WORDS
        )
        for rows in np.split(active_idx, np.flatnonzero(np.diff(chunk_ids)) + 1):
            left = rows.repeat(n_later_siblings[rows])
            right = left + 1 + np.arange(len(left)) - left.searchsorted(left)
            if goal:
                max_gains = (
                    np.minimum(freq[left], freq[right]) * prices[itemsets[right, -1]]
                )
                revenue = freq[left] * (goal.base + prices[itemsets[left]].sum(axis=1))
                can_reach_target = (
                    revenue + np.bincount(left, max_gains)[left] >= goal.target
                )
                left = left[can_reach_target]
                right = right[can_reach_target]
            intersections = bitmaps[left] & bitmaps[right]
            counts = np.einsum("ij,j->i", np.bitwise_count(intersections), word_weights)
            if not len(frequent_idx := np.flatnonzero(counts >= min_count)):
                continue
            left = left[frequent_idx]
            child_idx = np.arange(len(frequent_idx))
            children = np.column_stack(
                [itemsets[left], itemsets[right[frequent_idx], -1]]
            )
            sibling_counts = left.searchsorted(left, "right") - child_idx - 1
            yield from extend_itemsets(
                children,
                intersections[frequent_idx],
                counts[frequent_idx],
                sibling_counts,
                child_idx,
            )

    encoded = baskets.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    item_counts = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(item_counts, codes, np.repeat(weights, _lengths(baskets)))
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    order = order if goal else order[item_counts[order].argsort(kind="stable")]
    order = order[item_counts[order] >= min_count]
    items = encoded.dictionary.take(order)
    singletons = np.arange(len(order))
    prices = (
        goal.prices[np.unique(codes, return_index=True)[1][order]] if goal else None
    )
    n_empty = int(weights.sum() >= min_count and share.start == 0)
    yield decode_itemsets(np.empty((n_empty, 0), int)), np.full(n_empty, weights.sum())
    if max_size >= 1:
        item_bitmaps, word_weights = _build_item_bitmaps(
            baskets, weights, items if max_size > 1 else items[:0]
        )
        yield from extend_itemsets(
            singletons[:, None],
            item_bitmaps,
            item_counts[order],
            singletons[::-1],
            singletons[share],
        )


def concat_itemset_chunks(
    chunks: Iterator[tuple[pa.ListArray, np.ndarray]], max_items: float
) -> tuple[pa.ListArray, pa.Array]:
    """Concatenate one or more chunks of itemsets and counts.

    Returns a single null row if the total number of items exceeds ``max_items``.
    """
    itemsets, counts, n_items = [], [], 0
    for items, freq in chunks:
        if (n_items := n_items + len(items.values)) > max_items:
            return pa.nulls(1, items.type), pa.nulls(1, pa.int64())
        itemsets.append(items)
        counts.append(freq)
    return pa.concat_arrays(itemsets), pa.array(np.concatenate(counts))


class ItemsetMatcher:
    """Matches a fixed collection of non-empty itemsets against baskets.

    Itemsets are stored in a prefix tree so that common prefixes are evaluated once. Each node
    holds the index of its parent prefix and the item that it appends.
    """

    def __init__(self, itemsets: pa.ListArray, *extra_items: pa.Array):
        self.items = pa.concat_arrays([itemsets.flatten(), *extra_items]).unique()
        self._n_sets, self._levels = len(itemsets), []
        codes = _encode_items(itemsets, self.items)
        sizes = _lengths(itemsets)
        offsets = np.cumsum(sizes) - sizes
        prefix_idx = np.zeros(len(itemsets), np.int64)
        for depth in range(sizes.max(initial=0)):
            active_idx = np.flatnonzero(sizes > depth)
            terminal_idx = np.flatnonzero(sizes == depth + 1)
            edges = (
                prefix_idx[active_idx] * len(self.items)
                + codes[offsets[active_idx] + depth]
            )
            edges, prefix_idx[active_idx] = np.unique(edges, return_inverse=True)
            self._levels.append(
                (
                    *np.divmod(edges, len(self.items)),
                    terminal_idx,
                    prefix_idx[terminal_idx],
                )
            )

    def blocks(self, n_baskets: int) -> Iterator[slice]:
        """Return slices that split the baskets into blocks within the intermediate array limit."""
        block_size = 64 * max(
            1, _WORKING_WORDS // max(self._n_sets, len(self.items), 1)
        )
        return (
            slice(start, start + block_size)
            for start in range(0, n_baskets, block_size)
        )

    def bitmaps(self, baskets: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block's start index and its bitmaps for ``self.items``, one bit per basket."""
        for block in self.blocks(len(baskets)):
            unit_weights = np.ones(len(baskets[block]), int)
            yield block.start, _build_item_bitmaps(
                baskets[block], unit_weights, self.items
            )[0]

    def matches(self, baskets: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of basket and itemset indices where the basket contains the itemset."""
        for start, item_bitmaps in self.bitmaps(baskets):
            itemset_bitmaps = self.holders(item_bitmaps)
            for word_idx in range(
                0,
                itemset_bitmaps.shape[1],
                width := max(1, itemset_bitmaps.shape[1] // 32),
            ):
                itemset_idx, basket_idx = find_set_bits(
                    itemset_bitmaps[:, word_idx : word_idx + width]
                )
                yield start + 64 * word_idx + basket_idx, itemset_idx

    def holders(self, item_bitmaps: np.ndarray) -> np.ndarray:
        """Compute each itemset's bitmap of matching baskets from the bitmaps of ``self.items``."""
        itemset_bitmaps = np.empty((self._n_sets, item_bitmaps.shape[1]), np.uint64)
        for prefix_bitmaps, itemset_idx, prefix_idx in self._descend(item_bitmaps):
            itemset_bitmaps[itemset_idx] = prefix_bitmaps.take(prefix_idx, axis=0)
        return itemset_bitmaps

    def count(self, baskets: pa.ListArray, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of the baskets that contain each itemset."""
        freq = np.zeros(self._n_sets, np.int64)
        for block in self.blocks(len(baskets)):
            item_bitmaps, word_weights = _build_item_bitmaps(
                baskets[block], weights[block], self.items
            )
            for prefix_bitmaps, itemset_idx, prefix_idx in self._descend(item_bitmaps):
                freq[itemset_idx] += np.einsum(
                    "ij,j->i", np.bitwise_count(prefix_bitmaps), word_weights
                )[prefix_idx]
        return freq

    def _descend(
        self, item_bitmaps: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each tree level, yield the prefix bitmaps, the indices of the itemsets that end at
        that level, and their prefix indices."""
        prefix_bitmaps = ~np.zeros((1, item_bitmaps.shape[1]), np.uint64)
        for parent_idx, codes, itemset_idx, prefix_idx in self._levels:
            prefix_bitmaps = prefix_bitmaps.take(parent_idx, axis=0)
            prefix_bitmaps &= item_bitmaps.take(codes, axis=0)
            yield prefix_bitmaps, itemset_idx, prefix_idx


class RuleGroup:
    """A ``rules`` table with the antecedent matcher and consequents used by the rule kernels."""

    def __init__(self, rules: pa.Table):
        antecedents, consequents = (
            rules[name].combine_chunks() for name in ("antecedent", "consequent")
        )
        self.rules = rules
        self.matching = (ItemsetMatcher(antecedents, consequents), consequents)


def pair_batches_with_rules(
    batches: Iterator[pa.RecordBatch], rules: pa.Table, by: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, RuleGroup]]:
    """Split each batch by group and yield each group's baskets with its cached ``RuleGroup``."""
    rules_by_key = dict(split_groups(rules, by))
    cache = {}
    for batch in batches:
        for key, baskets in split_groups(batch, by):
            if key not in cache:
                cache[key] = RuleGroup(rules_by_key.get(key, rules[:0]))
            yield baskets, cache[key]


def first_rules(matches: np.ndarray) -> np.ndarray:
    """Keep only the first matching rule for each basket, clearing later matches in place."""
    matches[1:] &= ~np.bitwise_or.accumulate(matches)[:-1]
    return matches


def fire_rules(
    baskets: pa.ListArray,
    antecedents: ItemsetMatcher,
    consequents: pa.Array,
    best_steps: int | None,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Apply rules by forward chaining and yield (step, basket indices, rule indices).

    Rules must be sorted best first. Each step adds the consequent of a basket's best matching
    rule, for up to ``best_steps`` steps. If ``best_steps`` is None, each step fires the best rule
    for every consequent, until no rule applies.
    """
    consequent_codes = pc.index_in(consequents, antecedents.items).to_numpy()
    for start, item_bitmaps in antecedents.bitmaps(baskets):
        for step in itertools.islice(itertools.count(1), best_steps):
            matches = (
                antecedents.holders(item_bitmaps) & ~item_bitmaps[consequent_codes]
            )
            rule_idx, basket_idx = find_set_bits(
                first_rules(matches) if best_steps else matches
            )
            if not len(rule_idx):
                break
            np.bitwise_or.at(
                item_bitmaps,
                (consequent_codes[rule_idx], basket_idx >> 6),
                _bit_mask(basket_idx),
            )
            _, first_idx = np.unique(
                basket_idx * len(item_bitmaps) + consequent_codes[rule_idx],
                return_index=True,
            )
            yield step, start + basket_idx[first_idx], rule_idx[first_idx]


def top_rules(
    baskets: pa.ListArray, antecedents: ItemsetMatcher, consequents: pa.Array, n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (rank, basket indices, rule indices) for each basket's top ``n`` rules, deduplicated
    by consequent. Rules must be sorted best first."""
    consequent_codes = pc.index_in(consequents, antecedents.items).to_numpy()
    for start, item_bitmaps in antecedents.bitmaps(baskets):
        rule_idx, basket_idx = find_set_bits(
            antecedents.holders(item_bitmaps) & ~item_bitmaps[consequent_codes]
        )
        _, first_idx = np.unique(
            basket_idx * len(item_bitmaps) + consequent_codes[rule_idx],
            return_index=True,
        )
        basket_idx, rule_idx = np.divmod(
            np.sort(
                basket_idx[first_idx] * len(consequent_codes) + rule_idx[first_idx]
            ),
            len(consequent_codes),
        )
        ranks = np.arange(len(basket_idx)) - basket_idx.searchsorted(basket_idx) + 1
        for rank in range(1, min(n, ranks.max(initial=0)) + 1):
            yield rank, start + basket_idx[ranks == rank], rule_idx[ranks == rank]


def count_rule_matches(
    baskets: pa.ListArray, antecedents: ItemsetMatcher, consequents: pa.Array
) -> np.ndarray:
    """Count the baskets that each rule matches (row 0) and is the first to match (row 1)."""
    consequent_codes = pc.index_in(consequents, antecedents.items).to_numpy()
    counts = np.zeros((2, len(consequent_codes)), np.int64)
    for _, item_bitmaps in antecedents.bitmaps(baskets):
        matches = antecedents.holders(item_bitmaps) & ~item_bitmaps[consequent_codes]
        counts[0] += np.bitwise_count(matches).sum(axis=1, dtype=np.int64)
        counts[1] += np.bitwise_count(first_rules(matches)).sum(axis=1, dtype=np.int64)
    return counts


def build_cart_bitmaps(
    cart_ends: np.ndarray,
    event_idx: np.ndarray,
    codes: np.ndarray,
    is_add: np.ndarray,
    n_items: int,
) -> np.ndarray:
    """Build one bitmap per item, with a bit set for each event after which it is in the cart.

    ``cart_ends[i]`` is the exclusive end index of the cart that contains event ``i``. Cart updates
    must be in event order, each with an event index and an item code. An added item stays in the
    cart until that item's next update.
    """
    order = codes.argsort(kind="stable")
    event_idx = event_idx[order]
    codes = codes[order]
    is_add = is_add[order]
    next_update = np.where(
        np.diff(codes, append=-1) == 0, np.roll(event_idx, -1), len(cart_ends)
    )
    bitmaps = np.zeros((n_items, len(cart_ends) // 64 + 1), np.uint64)
    for bounds in (
        event_idx[is_add],
        np.minimum(next_update, cart_ends[event_idx])[is_add],
    ):
        np.bitwise_xor.at(bitmaps, (codes[is_add], bounds >> 6), _bit_mask(bounds))
    # A prefix XOR fills the bits between each start and end bound: within words, then across them.
    added_codes = np.unique(codes[is_add])
    filled = bitmaps[added_codes]
    for shift in (1, 2, 4, 8, 16, 32):
        filled ^= filled << shift
    filled[:, 1:] ^= np.bitwise_xor.accumulate(filled >> 63, axis=1)[
        :, :-1
    ] * ~np.uint64(0)
    bitmaps[added_codes] = filled
    return bitmaps


class _BasketChunk:
    """A chunk of consecutive encoded baskets, with an inverted index sorted by owner item.

    Only 32-bit values are retained per item; the wider arrays needed for sorting are freed before
    the next chunk is built.
    """

    def __init__(
        self,
        codes: np.ndarray,
        lengths: np.ndarray,
        items: np.ndarray,
        is_owner: np.ndarray,
        two_sided: bool,
    ):
        # Each basket has two lists, one per side. Unless two_sided is set, all items go in the first.
        list_idx = 2 * np.repeat(np.arange(len(lengths)), lengths) + (
            items[codes] & two_sided
        )
        self.n_items = len(items)
        self.sizes = np.bincount(list_idx, minlength=2 * len(lengths))
        list_values = codes[list_idx.argsort(kind="stable")] if two_sided else codes
        self.lists = pa.LargeListArray.from_arrays(
            np.append(0, self.sizes.cumsum()), list_values
        )
        owner_positions = np.flatnonzero(is_owner[codes])
        owner_positions = owner_positions[codes[owner_positions].argsort()]
        self.owners = codes[owner_positions]
        self.rows = (list_idx[owner_positions] ^ two_sided).astype(np.int32)

    def cells(self, owner_range: tuple[int, int], mirrored: bool) -> np.ndarray:
        """Return ``owner * n_items + other`` for each co-occurrence whose owner is in the range."""
        owner_slice = slice(
            *self.owners.searchsorted(np.array(owner_range, self.owners.dtype))
        )
        rows = self.rows[owner_slice]
        key_dtype = np.uint32 if self.n_items < 1 << 16 else np.int64
        owner = np.repeat(self.owners[owner_slice].astype(key_dtype), self.sizes[rows])
        other = self.lists.take(rows).flatten().to_numpy().astype(key_dtype)
        return (owner * self.n_items + other)[
            owner != other if mirrored else owner < other
        ]


def co_occurrences(
    baskets: pa.ListArray | pa.ChunkedArray,
    min_count: int,
    is_own: Callable[[np.ndarray], np.ndarray] | None = None,
    followers: pa.Array | None = None,
    two_sided: bool = False,
    mirrored: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Count pairs of integer items as a sparse matrix product, computed a few rows at a time.

    Memory does not grow quadratically with basket length, and only counts that reach ``min_count``
    are emitted. Each pair is owned by its smaller item, unless that item is in ``followers``,
    which never own a pair. Only pairs whose owner satisfies ``is_own`` are counted, and
    ``two_sided`` further restricts them to pairs of one even and one odd item.

    If ``mirrored``, each selected item is emitted as ``item_a`` with every co-occurring item, and
    also as ``item_b`` with those in ``followers``.
    """
    # Encode items so that the owner of a pair has the smaller code.
    followers = followers.to_numpy() if followers else np.empty(0, np.int8)
    flat_items = pc.list_flatten(baskets)
    unique_items, item_counts = (
        column.to_numpy() for column in flat_items.value_counts().flatten()
    )
    candidate_owners = np.setdiff1d(unique_items, followers)
    items = np.concatenate([candidate_owners, followers])
    is_owner = np.zeros(len(items), bool)
    is_owner[: len(candidate_owners)] = is_own(candidate_owners) if is_own else True
    is_owner &= np.isin(items, unique_items[item_counts >= min_count])

    codes = pc.index_in(flat_items, pa.array(items)).to_numpy()
    lengths = pc.list_value_length(baskets).fill_null(0).to_numpy()
    offsets = lengths.cumsum() - lengths
    split_idx = np.flatnonzero(np.diff(offsets // _RUN_ITEMS)) + 1
    chunks = []
    pairs_per_owner = np.zeros(len(items), np.int64)
    for chunk_codes, chunk_lengths in zip(
        np.split(codes, offsets[split_idx]), np.split(lengths, split_idx)
    ):
        chunks.append(
            chunk := _BasketChunk(
                chunk_codes, chunk_lengths, items, is_owner, two_sided
            )
        )
        np.add.at(pairs_per_owner, chunk.owners, chunk.sizes[chunk.rows])

    # An owner is never split across ranges, so the counts for each range are final.
    bounds = np.flatnonzero(np.diff(pairs_per_owner.cumsum() // _WORKING_WORDS)) + 1
    for owner_range in itertools.pairwise([0, *bounds, len(items)]):
        pair_keys = np.concatenate(
            [chunk.cells(owner_range, mirrored) for chunk in chunks]
        )
        pair_keys, freq = np.unique(pair_keys, return_counts=True)
        owner, other = np.divmod(pair_keys[freq >= min_count], len(items))
        a = items[owner]
        b = items[other]
        freq = freq[freq >= min_count]
        if mirrored:
            needs_mirror = other >= len(candidate_owners)
            a, b, freq = (
                np.append(a, b[needs_mirror]),
                np.append(b, a[needs_mirror]),
                np.append(freq, freq[needs_mirror]),
            )
        else:
            a, b = np.minimum(a, b), np.maximum(a, b)
        yield pa.record_batch({"item_a": a, "item_b": b, "freq": freq})


def build_indicator_matrix(baskets: pa.ListArray, items: pa.Array) -> np.ndarray:
    """Build a Boolean matrix indicating which baskets (rows) contain which ``items`` (columns)."""
    matrix = np.zeros((len(baskets), len(items) + 1), bool)
    matrix[parent_indices(baskets), _encode_items(baskets, items)] = True
    return matrix[:, :-1]


def count_cooccurrences(
    baskets: pa.ListArray, basket_masks: np.ndarray, items: pa.Array
) -> np.ndarray:
    """For each row of ``basket_masks``, count the selected baskets containing each of ``items``."""
    codes = _encode_items(baskets, items)
    codes, basket_idx = codes[codes >= 0], parent_indices(baskets)[codes >= 0]
    counts = np.empty((len(basket_masks), len(items)), np.int64)
    for i, mask in enumerate(np.ascontiguousarray(basket_masks)):
        counts[i] = np.bincount(
            codes.compress(mask.take(basket_idx)), minlength=len(items)
        )
    return counts


def estimate_cardinality(registers: np.ndarray) -> int:
    """Estimate a HyperLogLog sketch's distinct count, using linear counting at low cardinality."""
    n = len(registers)
    histogram = np.bincount(registers)
    if histogram[0] > n / 20:
        return round(n * np.log(n / histogram[0]))
    return round(
        0.7213
        / (1 + 1.079 / n)
        * n
        * n
        / (histogram * 0.5 ** np.arange(len(histogram))).sum()
    )
