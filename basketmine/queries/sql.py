"""DuckDB subqueries shared by the queries' SQL definitions."""

PURCHASES = """(
    SELECT *, list_sort(list_distinct(item_ids)) AS items
    FROM baskets WHERE item_ids IS NOT NULL)"""

# A row with weight w is repeated w times.
WEIGHTED_PURCHASES = """(
    SELECT list_sort(list_distinct(item_ids)) AS items, unnest(range(coalesce(weight, 1)))
    FROM weighted_baskets WHERE item_ids IS NOT NULL)"""

VALID_RULES = """(
    SELECT rule_id, list_sort(list_distinct(antecedent)) AS antecedent, consequent, confidence
    FROM stored_rules
    WHERE len(antecedent) > 0 AND list_count(antecedent) = len(antecedent)
      AND consequent IS NOT NULL AND confidence > 0 AND confidence <= 1)"""

ARCHIVED_ITEMSETS = """(
    SELECT model_id AS part, list_sort(list_distinct(item_ids)) AS items, max(freq) AS freq
    FROM archived_itemsets WHERE list_count(item_ids) > 0 AND freq >= 1 GROUP BY ALL)"""

CHANGED_BASKETS = """(
    SELECT *, list_sort(list_distinct(item_ids)) AS items FROM (
        SELECT basket_id, shopper_id, store_id, bought_at, item_ids, change_id FROM basket_changes
        QUALIFY NOT voided AND 1 = row_number() OVER (
            PARTITION BY basket_id ORDER BY changed_at DESC, change_id DESC)
        UNION ALL
        SELECT basket_id, shopper_id, store_id, bought_at, item_ids, NULL
        FROM baskets ANTI JOIN basket_changes USING (basket_id)))"""

DATED_EVENTS = "(SELECT DISTINCT * FROM cart_events WHERE event_at IS NOT NULL)"


def space_separated(items: str) -> str:
    """Build an expression that formats a list as a space-separated string."""
    return f"coalesce(array_to_string({items}, ' '), '')"


def utc_date(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def is_sampled(key: str) -> str:
    """Build a predicate that selects the default hash-based sample."""
    return f"('0x' || md5('810:' || {key})[:8])::BIGINT < 0.02::DOUBLE * 4294967296"


def lines(table: str) -> str:
    """Parse text lines into ``line_id``, ``line_no``, ``numbers`` and ``items``. The last two are
    null for invalid lines."""
    return rf"""(
    SELECT line_id, line_no, list_sort(list_distinct(numbers)) AS items, numbers FROM (
        SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS line_no,
            regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
            [TRY_CAST(token AS INTEGER) FOR token IN string_split(trimmed, ' ')] AS tokens,
            CASE WHEN regexp_full_match(trimmed, '[+-]?[0-9]+( [+-]?[0-9]+)*')
                  AND list_count(tokens) = len(tokens) THEN tokens END AS numbers
        FROM {table}))"""


USERS = lines("user_lines")
TRAINING = f"(FROM {lines('basket_lines')} WHERE items IS NOT NULL)"
SAMPLED_TRAINING = f"(FROM {TRAINING} WHERE {is_sampled('line_no')})"

SAVED_ITEMSETS = f"""(
    SELECT 0 AS part, list_sort(list_distinct(numbers[:-2])) AS items,
        max(numbers[-1])::BIGINT AS freq
    FROM {lines("itemset_lines")} WHERE len(numbers) > 1 AND numbers[-1] >= 1 GROUP BY 1, 2)"""

SAVED_RANKS = f"""(
    SELECT item, max(place - 1)::INTEGER AS rank FROM (
        SELECT unnest(numbers) AS item, generate_subscripts(numbers, 1) AS place
        FROM {lines("ranking_lines")} WHERE line_no = 0)
    GROUP BY item)"""


def item_counts(source: str, group_key: str = "0") -> str:
    """Compute the basket count ``n`` and each ``item``'s ``freq`` and ``rank`` per ``group_key``."""
    return f"""(
    SELECT part, item, count(*) AS freq, n,
        (row_number() OVER (PARTITION BY part ORDER BY count(*) DESC, item) - 1)::INTEGER AS rank
    FROM (SELECT part, n, unnest(items) AS item FROM (
        SELECT {group_key} AS part, items, count(*) OVER (PARTITION BY {group_key}) AS n FROM {source}))
    GROUP BY part, item, n)"""


def frequent_items(source: str, min_support: float = 0.092) -> str:
    """Filter :func:`item_counts` to the items that meet ``min_support``."""
    return f"(FROM {item_counts(source)} WHERE freq >= ceil({min_support}::DOUBLE * n))"


def pruned_baskets(source: str, key: str, ranked_items: str) -> str:
    """Select each basket's frequent ``items`` and their ``ranks``, in rank order."""
    return f"""(
    SELECT {key}, coalesce(ranks, []) AS ranks, coalesce(kept, []) AS items
    FROM {source} LEFT JOIN (
        SELECT {key}, list(rank ORDER BY rank) AS ranks, list(item ORDER BY rank) AS kept
        FROM (SELECT {key}, unnest(items) AS item FROM {source}) JOIN {ranked_items} USING (item)
        GROUP BY {key}) USING ({key}))"""


def item_bitmaps(
    source: str, min_support: float, min_count: int, group_key: str = "0"
) -> str:
    """Select frequent items with their count threshold (``floor``) and basket bitmap (``holders``)."""
    return f"""(
    WITH numbered AS MATERIALIZED (
        SELECT {group_key} AS part, items, row_number() OVER () AS number FROM {source})
    SELECT part, item, rank, n, greatest({min_count}, ceil({min_support}::DOUBLE * n)) AS floor,
        string_agg(list_contains(items, item)::INTEGER, '' ORDER BY number)::BIT AS holders
    FROM {item_counts("numbered", "part")} JOIN numbered USING (part)
    WHERE freq >= floor GROUP BY ALL)"""


def itemsets(
    source: str, min_support: float = 0.092, min_count: int = 1, group_key: str = "0"
) -> str:
    """Mine frequent itemsets per ``group_key``. Each row has the group (``part``), the sorted
    ``items``, the items in rank order (``by_rank``), their ``ranks``, ``freq`` and ``n``.
    """
    return f"""(
    WITH RECURSIVE single AS MATERIALIZED {item_bitmaps(source, min_support, min_count, group_key)},
    grown AS (
        SELECT part, [item] AS by_rank, [rank] AS ranks, n, holders FROM single
        UNION ALL
        SELECT s.part, list_prepend(item, by_rank), list_prepend(rank, ranks), s.n,
            g.holders & s.holders
        FROM grown g JOIN single s ON g.part = s.part AND rank < ranks[1]
        WHERE CASE WHEN g.part = s.part THEN bit_count(g.holders & s.holders) >= floor END)
    SELECT part, list_sort(by_rank) AS items, by_rank, ranks, bit_count(holders)::BIGINT AS freq, n
    FROM grown)"""


def member_bitmaps(source: str, itemset_table: str) -> str:
    """Compute a basket bitmap (``holders``) for each ``item`` in the itemsets' ``members``."""
    return f"""(
    SELECT item, string_agg(list_contains(items, item)::INTEGER, '' ORDER BY number)::BIT AS holders
    FROM (SELECT DISTINCT unnest(members) AS item FROM {itemset_table}),
        (SELECT items, row_number() OVER () AS number FROM {source})
    GROUP BY item)"""


def recounted_itemsets(source: str) -> str:
    """Select the saved itemsets (``members``, ``saved_freq``) with their ``freq`` in ``source``."""
    return f"""(
    WITH saved AS MATERIALIZED (SELECT items AS members, freq AS saved_freq FROM {SAVED_ITEMSETS})
    SELECT members, saved_freq, coalesce(bit_count(bit_and(holders)), 0)::BIGINT AS freq
    FROM (SELECT *, unnest(members) AS item FROM saved)
    LEFT JOIN {member_bitmaps(source, "saved")} USING (item) GROUP BY members, saved_freq)"""


def rules(itemset_table: str) -> str:
    """Derive all association rules from a table of itemsets, grouped by its ``part`` column."""
    return f"""(
    WITH counted AS MATERIALIZED {itemset_table}
    SELECT whole.part, rest.items AS antecedent, consequent, whole.freq,
        whole.freq / rest.freq AS confidence
    FROM (SELECT *, unnest(items) AS consequent FROM counted) whole
    JOIN counted rest ON rest.part = whole.part
     AND rest.items = [item FOR item IN whole.items IF item != consequent])"""


def containment_join(source: str, patterns: str, column: str = "antecedent") -> str:
    """Join each basket to every row of ``patterns`` whose ``column`` is a subset of its items."""
    return f"""(
    WITH pattern AS MATERIALIZED {patterns},
    held AS MATERIALIZED (
        SELECT * EXCLUDE (member) FROM (SELECT *, unnest(items) AS member FROM {source})
        JOIN (SELECT DISTINCT {column} FROM pattern) ON member = {column}[-1]
        WHERE list_has_all(items, {column}))
    FROM held JOIN pattern USING ({column}))"""


def matches(source: str, rule_table: str) -> str:
    """Join each basket to every rule that applies to it."""
    return f"(FROM {containment_join(source, rule_table)} WHERE NOT list_contains(items, consequent))"


def recommendations(source: str, key: str, rule_table: str, default: str = "0") -> str:
    """Select the ``item`` and ``confidence`` of the top matching rule for each basket ``key``."""
    return f"""(
    SELECT {key}, coalesce(consequent, {default}) AS item, coalesce(confidence, 0) AS confidence
    FROM {source} LEFT JOIN (
        SELECT {key}, consequent, max(confidence) AS confidence
        FROM {matches(source, rule_table)} GROUP BY {key}, consequent
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY max(confidence) DESC, consequent) = 1
    ) USING ({key}))"""


def carts(events: str) -> str:
    """Compute the final ``items`` of each ``cart_id`` after applying its events."""
    return f"""(
    SELECT cart_id,
        coalesce(list(item ORDER BY item) FILTER (is_held AND item IS NOT NULL), []) AS items
    FROM (SELECT cart_id, item, last(kind = 'add' ORDER BY event_at, event_id)
              FILTER (kind IN ('add', 'remove')) AS is_held
          FROM {events} GROUP BY cart_id, item)
    GROUP BY cart_id)"""


def pairs(source: str, group_key: str = "0") -> str:
    """Count co-occurrences (``freq``) of distinct ``item_a`` and ``item_b`` per ``group_key``."""
    return f"""(
    SELECT part, item_a, item_b, count(*) AS freq
    FROM (SELECT part, item_a, unnest(items) AS item_b
          FROM (SELECT {group_key} AS part, items, unnest(items) AS item_a FROM {source}))
    WHERE item_a != item_b GROUP BY ALL)"""
