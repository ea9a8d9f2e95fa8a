"""Fuzzy matching of companies, name queries and city spellings. All results are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions.binding import once
from firmroll.functions.identity import compact, name_key
from firmroll.operators import skew
from firmroll.operators.ordering import top_n_per_group
from firmroll.operators.trigram_join import similarity_query_join, similarity_self_join
from firmroll.runtime import materialize
from firmroll.settings import TILE_ROWS


def near_duplicates(companies: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find same-city company pairs whose ``name|address`` trigram similarity meets ``threshold``.

    Identical texts are deduplicated before matching and expanded to company pairs in the output.
    """
    keys = F.array(name_key(F.col("name")), compact(F.col("address")))
    members = materialize(
        companies.filter("city_id IS NOT NULL")
        .select("id", "city_id", once(keys).alias("keys"))
        .filter("keys[0] IS NOT NULL AND keys[1] <> ''")
        .selectExpr("id", "city_id", "array_join(keys, '|') AS text")
    )
    return find_similar_pairs(members, "city_id", threshold)


def find_similar_pairs(
    members: DataFrame, block_column: str, threshold: float, ngram_size: int = 3
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``similarity`` for all similar pairs within each block.

    ``members`` is read twice. It must have one row per ``id`` and ``block_column`` value, with a
    compacted ``text`` of at least ``ngram_size`` characters.
    """
    keys = [block_column, "text"]
    texts = _distinct_texts(members, keys)
    text_pairs = similarity_self_join(
        texts.withColumnRenamed(block_column, "block"), threshold, ngram_size
    )
    exact_matches = texts.filter("copies > 1").selectExpr("set_id", "set_id", "1D")
    return _expand_to_member_pairs(
        text_pairs.union(exact_matches), texts, members, keys
    )


def similar_names(
    queries: DataFrame, companies: DataFrame, threshold: float = 0.5, limit: int = 10
) -> DataFrame:
    """Return the companies whose name keys are most similar to that of each query ``q``."""
    # Of the companies that share a name, only the top ``limit`` can ever be suggested.
    company_terms = _name_terms(companies, "name", "id", "reviews_count")
    top_companies = top_n_per_group(
        company_terms, ["text"], [F.desc("reviews_count"), "id"], limit
    )
    names = top_companies.groupBy("text").agg(
        F.expr("collect_list(struct(id, reviews_count)) AS bearers")
    )
    query_terms = _name_terms(queries, "q").distinct()
    texts = _with_set_id(
        names.unionByName(query_terms, allowMissingColumns=True)
    ).selectExpr("*", "0 AS block", "bearers IS NULL AS sought")
    matches = (
        similarity_query_join(texts, threshold)
        .join(texts.selectExpr("set_id AS b_id", "bearers").hint("merge"), "b_id")
        .join(
            texts.filter("sought").selectExpr("set_id AS a_id", "text AS term"), "a_id"
        )
        .selectExpr("term", "similarity", "inline(bearers)")
    )
    order = [F.desc("similarity"), F.desc("reviews_count"), "id"]
    return top_n_per_group(matches, ["term"], order, limit).select(
        "term", "position", "id", "similarity"
    )


def nearest_aliases(
    spellings: DataFrame, city_aliases: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Add the closest alias within ``max_distance`` edits of each ``city_key``, if there is one.

    When an alias is split into ``max_distance + 1`` segments, at least one appears unchanged and
    near its original offset in any match (Li et al., "Pass-Join", 2011). Only spellings that
    contain such a segment are compared.
    """
    bounds_template = "stack(1, length * piece div {0}, length * (piece + 1) div {0}) AS (start, stop)"
    segments_sql = f"explode(sequence(0, {max_distance})) AS piece"
    segment_index = (
        city_aliases.selectExpr("*", "length(alias_key) AS length", segments_sql)
        .selectExpr("*", bounds_template.format(max_distance + 1))
        .withColumn(
            "text", F.expr("substring(alias_key, int(start) + 1, int(stop - start))")
        )
    )
    offsets_sql = f"explode(sequence(-{max_distance}, {max_distance}))"
    probes = (
        spellings.selectExpr("city_key", f"{offsets_sql} AS growth")
        .selectExpr("city_key", "length(city_key) + growth AS length", segments_sql)
        .selectExpr("*", bounds_template.format(max_distance + 1))
        .selectExpr("*", f"{offsets_sql} AS shift")
        .filter("start + shift >= 0")
        .withColumn(
            "text",
            F.expr("substring(city_key, int(start) + shift + 1, int(stop - start))"),
        )
        .drop("start", "stop")
    )
    nearest = (
        probes.join(segment_index, ["length", "piece", "text"])
        .withColumn("distance", F.levenshtein("city_key", "alias_key"))
        .filter(F.col("distance") <= max_distance)
        .groupBy("city_key")
        .agg(F.expr("min(struct(distance, alias_key, city_name)) AS best"))
        .selectExpr(
            "city_key",
            "best.alias_key AS nearest_alias",
            "best.city_name AS suggested_city",
            "best.distance",
        )
    )
    return spellings.join(nearest, "city_key", "left")


def _name_terms(df: DataFrame, column: str, *keep: str) -> DataFrame:
    """Select the name key of ``column`` as ``text``, dropping keys too short to form a trigram."""
    terms = df.select(once(name_key(F.col(column))).alias("text"), *keep)
    return terms.filter("length(text) >= 3")


def _with_set_id(texts: DataFrame) -> DataFrame:
    """Assign each distinct text a ``set_id``, used as its surrogate key in all joins."""
    return materialize(texts.withColumn("set_id", F.monotonically_increasing_id()))


def _distinct_texts(members: DataFrame, keys: list[str]) -> DataFrame:
    aggregates = F.expr("count(*) AS copies"), F.expr("min(id) AS first_id")
    return _with_set_id(members.groupBy(*keys).agg(*aggregates))


def _expand_to_member_pairs(
    text_pairs: DataFrame, texts: DataFrame, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Expand text pairs into company pairs, in tiles of bounded size."""
    band_count_sql = f"ceil(copies / {TILE_ROWS.of(texts.sparkSession)})"
    duplicate_texts = texts.filter("copies > 1").hint("merge")
    bands = materialize(
        skew.lookup(members, duplicate_texts, keys, ["id"], "inner")
        .groupBy("set_id", F.expr(f"pmod(hash(id), {band_count_sql}) AS band"))
        .agg(F.expr("collect_list(id) AS ids"))
        .union(texts.filter("copies = 1").selectExpr("set_id", "0L", "array(first_id)"))
    )
    # Build the tiles on narrow rows first, and only then join in their two id arrays.
    tiles = text_pairs
    for side in "ab":
        tiles = tiles.join(
            bands.drop("ids").toDF(f"{side}_id", f"{side}_band"), f"{side}_id"
        )
    for side in "ab":
        keys = [f"{side}_id", f"{side}_band"]
        tiles = tiles.join(bands.toDF(*keys, f"{side}_ids"), keys)
    return (
        skew.force_repartition(tiles, "a_id", "a_band", "b_id", "b_band")
        .selectExpr(
            "a_id = b_id AS alike", "similarity", "b_ids", "explode(a_ids) AS a"
        )
        .selectExpr("alike", "similarity", "a", "explode(b_ids) AS b")
        .filter("NOT alike OR a < b")
        .selectExpr(
            "least(a, b) AS left_id", "greatest(a, b) AS right_id", "similarity"
        )
    )
