"""Execute a batch of paginated search requests using rank selection.

The directory is ranked once. A page is then a range of ranks among a search's matches, and the goal
is to find those rows without materializing every match. The listing is split into a few hundred
ranges, or *nodes*, and each search's matches are only counted per node. The counts identify the
nodes that overlap a requested page. The rest are pruned, and the remaining nodes are split again
until each is a single company.

Each level takes one pass over the unpruned part of the listing, and the number of levels is
logarithmic in the directory size. Each level stores at most one node per company on a requested
page, regardless of the directory size or the number of matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.text import ngrams
from firmroll.functions.whitespace import trim
from firmroll.operators import skew
from firmroll.operators.ordering import number_rows
from firmroll.operators.search import (
    PAGINATION_COLUMNS,
    listing_order,
    with_pagination,
    with_requested_page,
)
from firmroll.runtime import ObservedMetrics, coalesce_if_small, run_concurrently, spool
from firmroll.schemas import RECORD_FIELDS
from firmroll.settings import SEARCH_BROADCAST_BYTES, SEARCH_FAN_OUT

# A search text is looked up by one of its n-grams (its anchor), using the longest length that fits.
_ANCHOR_LENGTHS = (1, 2, 4, 8)
# Key sets that may be too large to broadcast are hashed into this many buckets for prefiltering.
_PREFILTER_HASHES = 1 << 23

_FILTER_COLUMNS = ["city", "category"]
_SEARCH_KEYS = ["text", *_FILTER_COLUMNS]
# Requests that match on all of these columns get the same response.
_PAGE_REQUEST_KEYS = [*_SEARCH_KEYS, "wished_page", "per_page"]
_MATCH_COLUMNS = [*_SEARCH_KEYS, "node", "step", "position"]

_IS_EXPANDABLE = "span > 1"
_NODE_BYTES = "octet_length(text) + octet_length(city) + octet_length(category) + 96"


def execute_search_requests(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Return the pagination metadata and the requested page's ``items`` per ``request_id``."""
    normalized = requests.withColumn("text", F.lower(trim(F.col("q")))).fillna(
        "", _SEARCH_KEYS
    )

    def prepare_requests() -> tuple[DataFrame, DataFrame]:
        parsed = coalesce_if_small(
            spool(
                with_requested_page(normalized)
                .select("request_id", *_PAGE_REQUEST_KEYS)
                .distinct()
            )
        )
        return parsed, coalesce_if_small(
            spool(with_anchors(parsed.select(_PAGE_REQUEST_KEYS).distinct()))
        )

    rank_listing = partial(number_rows, view.select(*RECORD_FIELDS), listing_order())
    (listing, row_count), (parsed, page_requests) = run_concurrently(
        view.sparkSession, rank_listing, prepare_requests
    )
    nodes = reduce(DataFrame.union, select_ranks(page_requests, listing, row_count))
    items = listing.selectExpr(
        "position AS node", f"struct({', '.join(RECORD_FIELDS)}) AS item"
    )
    pages = (
        nodes.filter(f"NOT {_IS_EXPANDABLE}")
        .join(items, "node")
        .groupBy(*_PAGE_REQUEST_KEYS, "total")
        .agg(F.expr("sort_array(collect_list(struct(node, item))).item AS items"))
    )
    responses = with_pagination(
        parsed.join(skew.splittable(pages), _PAGE_REQUEST_KEYS, "left").fillna(
            0, ["total"]
        )
    )
    return responses.selectExpr(
        "request_id", *PAGINATION_COLUMNS, "coalesce(items, array()) AS items"
    )


def response_as_json() -> Column:
    """Serialize a row of :func:`execute_search_requests` as the JSON response for a client."""
    response = F.expr(
        "struct(items, total, page, per_page AS perPage, total_pages AS totalPages)"
    )
    return F.to_json(response, {"ignoreNullFields": "false"})


def select_ranks(
    page_requests: DataFrame, listing: DataFrame, row_count: int
) -> Iterator[DataFrame]:
    """Yield the materialized nodes that overlap the requested pages, one DataFrame per level.

    ``page_requests`` must come from :func:`with_anchors`. Each output row holds a page request, its
    ``total`` match count and a ``node``, which covers the rows where ``position div span = node``.
    ``size`` is the number of matches in the node and ``before`` the number preceding it. When
    ``span`` is 1, the node is the position of a single company. Requests with no matches produce
    no rows.
    """
    spark = listing.sparkSession
    fan_out = SEARCH_FAN_OUT.of(spark)
    broadcast_limit = SEARCH_BROADCAST_BYTES.of(spark)
    if fan_out < 2:
        raise ValueError(f"{SEARCH_FAN_OUT.key} must be 2 or more")
    span = fan_out
    while span <= row_count:
        span *= fan_out
    root_exprs = (
        "bigint(NULL) AS total",
        "0L AS node",
        f"{span}L AS span",
        "0L AS before",
    )
    nodes, node_bytes = _materialize_nodes(
        page_requests.selectExpr("*", *root_exprs, f"{row_count}L AS size")
    )
    while True:
        parents = nodes.filter(_IS_EXPANDABLE)
        can_broadcast = sum(node_bytes.values()) <= broadcast_limit
        # A node with few matches expands directly to leaves, regardless of its span.
        step = F.expr(f"if(size <= {fan_out}, 1L, {span // fan_out}L) AS step")
        active_nodes = parents.select(*_SEARCH_KEYS, "anchor", "node", step).distinct()
        node_rows = listing.withColumn("node", F.expr(f"position div {span}"))
        if span == fan_out:
            matches = _match_last_level(node_rows, active_nodes, can_broadcast)
        else:
            node_rows = (
                node_rows
                if span > row_count
                else _prefilter_by_keys(node_rows, active_nodes, "node")
            )
            name_matches = _match_by_name(
                node_rows,
                active_nodes.filter("text <> ''"),
                node_bytes["name"] <= broadcast_limit,
            )
            filter_matches = _match_by_filters(
                node_rows,
                active_nodes.filter("text = ''"),
                node_bytes["place"] <= broadcast_limit,
            )
            matches = name_matches.union(filter_matches)
        nodes, node_bytes = _materialize_nodes(
            _expand_nodes(parents, matches, can_broadcast)
        )
        yield nodes
        if not any(node_bytes.values()):
            return
        span //= fan_out


def _materialize_nodes(nodes: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Write the nodes to a scratch table and estimate the bytes of the expandable ones.

    Sizes are reported separately for nodes with search text (``name``) and without (``place``).
    """
    bytes_template = (
        f"coalesce(sum(if({_IS_EXPANDABLE} AND text {{}} '', {_NODE_BYTES}, 0)), 0)"
    )
    metrics = ObservedMetrics(
        name=bytes_template.format("<>"), place=bytes_template.format("=")
    )
    return coalesce_if_small(spool(metrics.of(nodes))), metrics.figures()


def _expand_nodes(
    parents: DataFrame, matches: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Count ``matches`` per child node and keep the children that overlap each requested page.

    Matches are aggregated map-side, and each window partition holds only one node's children.
    """
    running_window = Window.partitionBy(*_SEARCH_KEYS, "node").orderBy("child")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_sums = {
        "in_parent": F.sum("count").over(full_window),
        "so_far": F.sum("count").over(running_window),
    }
    children = (
        matches.groupBy(
            *_SEARCH_KEYS, "node", "step", F.expr("position div step AS child")
        )
        .count()
        .withColumns(window_sums)
    )
    if can_broadcast:
        parents = F.broadcast(parents)
    else:
        children = skew.splittable(children)
    candidates = children.join(parents, [*_SEARCH_KEYS, "node"]).selectExpr(
        *_PAGE_REQUEST_KEYS,
        "anchor",
        "coalesce(total, in_parent) AS total",
        "child AS node",
        "step AS span",
        "before + so_far - count AS before",
        "count AS size",
    )
    overlaps_page = "before < page * per_page AND before + size > (page - 1) * per_page"
    return with_pagination(candidates).filter(overlaps_page).select(candidates.columns)


def _match_last_level(
    node_rows: DataFrame, active_nodes: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Find matches in last-level ``active_nodes`` by testing each of their few companies."""
    companies = node_rows.selectExpr(
        "node",
        "position",
        "lower(name) AS name",
        "city AS own_city",
        "category AS own_category",
    )
    return (
        companies.join(_with_join_strategy(active_nodes, can_broadcast), "node")
        .filter(
            "city IN ('', own_city) AND category IN ('', own_category) AND contains(name, text)"
        )
        .select(_MATCH_COLUMNS)
    )


def _match_by_name(
    node_rows: DataFrame, active_nodes: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Find matches in ``active_nodes`` for requests with search text.

    Names are equi-joined to search texts on anchor and node, and the hits are then equi-joined to
    the searches on the filter columns. This avoids a cross join of companies and requests, and
    below the first level it produces no hits outside the active nodes.
    """
    filter_combinations = F.collect_set(
        F.expr("struct(city <> '' AS city, category <> '' AS category)")
    )
    search_texts = active_nodes.groupBy("anchor", "node", "text").agg(
        filter_combinations.alias("filters")
    )
    name_ngrams = F.concat(*(ngrams(F.col("name"), n) for n in _ANCHOR_LENGTHS))
    lowercased = node_rows.withColumn("name", F.lower("name"))
    candidates = lowercased.withColumn("anchor", F.explode_outer(name_ngrams))
    if not can_broadcast:
        candidates = _prefilter_by_keys(candidates, active_nodes, "anchor", "node")
    hits = candidates.join(
        _with_join_strategy(search_texts, can_broadcast), ["anchor", "node"]
    ).filter("contains(name, text)")
    return _join_on_filters(
        hits, _with_join_strategy(active_nodes, can_broadcast), ["text", "node"]
    )


def _match_by_filters(
    node_rows: DataFrame, active_nodes: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Find matches in ``active_nodes`` for requests without search text, skipping name matching."""
    filter_combinations = F.expr(
        "array((false, false), (false, true), (true, false), (true, true))"
    )
    filters = filter_combinations.cast(
        "array<struct<city: boolean, category: boolean>>"
    )
    return _join_on_filters(
        node_rows.withColumn("filters", filters),
        _with_join_strategy(active_nodes, can_broadcast),
        ["node"],
    )


def _join_on_filters(
    hits: DataFrame, active_nodes: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each hit once per combination in ``filters``, with unused filter columns set to ''."""
    masked_cols = {
        name: F.expr(f"if(filter.{name}, nullif({name}, ''), '')")
        for name in _FILTER_COLUMNS
    }
    return (
        hits.withColumn("filter", F.explode("filters"))
        .withColumns(masked_cols)
        .join(active_nodes, [*join_keys, *_FILTER_COLUMNS])
        .select(_MATCH_COLUMNS)
    )


def _with_join_strategy(nodes: DataFrame, can_broadcast: bool) -> DataFrame:
    return F.broadcast(nodes) if can_broadcast else skew.splittable(nodes)


def _prefilter_by_keys(df: DataFrame, active_nodes: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows whose ``keys`` may occur in ``active_nodes``, without shuffling ``df``.

    Uses a broadcast semi join on key hashes, so false positives are possible.
    """
    key_hash = F.pmod(F.hash(*keys), F.lit(_PREFILTER_HASHES))
    active_hashes = F.broadcast(active_nodes.select(key_hash.alias("hash")).distinct())
    return df.join(active_hashes, key_hash == F.col("hash"), "semi")


def with_anchors(page_requests: DataFrame) -> DataFrame:
    """Add an ``anchor`` column: the n-gram of ``text`` that is rarest across all search texts.

    A rare anchor reduces false positives. Empty text gets an empty anchor.
    """
    anchor_length = "CASE {} END".format(
        " ".join(
            f"WHEN length(text) >= {n} THEN {n}"
            for n in (*reversed(_ANCHOR_LENGTHS), 0)
        )
    )
    # Any n-gram finds every match, so sampling a few dozen from a long text is enough.
    stride = "int(length(text) div 32) + 1"
    candidates = (
        page_requests.selectExpr("text", f"{anchor_length} AS length")
        .distinct()
        .selectExpr(
            "*", f"explode(sequence(1, length(text) - length + 1, {stride})) AS start"
        )
        .selectExpr("text", "substring(text, start, length) AS anchor")
    )
    anchor_counts = candidates.groupBy("anchor").agg(F.expr("count(*) AS rivals"))
    rarest_anchor = F.expr("min(struct(rivals, anchor)).anchor AS anchor")
    anchors = (
        candidates.join(skew.splittable(anchor_counts), "anchor")
        .groupBy("text")
        .agg(rarest_anchor)
    )
    return page_requests.join(skew.splittable(anchors), "text")
