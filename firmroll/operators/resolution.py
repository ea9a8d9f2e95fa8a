"""Entity resolution for company listings, using a trained classifier or manual review labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.binding import once
from firmroll.functions.identity import LEGAL_FORMS, name_key, words
from firmroll.functions.text import empty_to_null
from firmroll.operators import learning, skew
from firmroll.operators.bigram_join import find_similar_pairs, with_bigram_masks
from firmroll.operators.graphs import connected_components
from firmroll.runtime import COMPRESSION_OPTIONS, materialize, scratch_space, spool

# A single false match merges two entire entities, so the threshold is above 0.5.
MIN_MATCH_SCORE = 0.6
# The training data has few completely dissimilar pairs, so the matcher does not score them.
MIN_NAME_SIMILARITY = 0.3

# All listing columns that the matcher compares.
_COMPARISON_COLUMNS = (
    "name address city_id category_id rating reviews_count phone_norm site_key".split()
)

# Blocking key types, each with the feature values of the pairs that no later type covers.
_NO_CONTACT_FEATURES = {"same_phone": 0, "same_site": 0}
_BLOCKING_KEY_FEATURES = {
    "city": _NO_CONTACT_FEATURES,
    "words": _NO_CONTACT_FEATURES,
    "phone": {"same_phone": 1, "same_site": 0},
    "site": {"same_phone": 0, "same_site": 1},
    "contacts": {"same_phone": 1, "same_site": 1},
}
# Address features for different streets, possibly the same street, and a missing address.
_DIFFERENT_STREET_FEATURES = {
    "other_street": 1,
    "no_address": 0,
    "address_likeness": 0,
    "same_door": 0,
}
_SAME_STREET_FEATURES = {"other_street": 0, "no_address": 0}
_NO_ADDRESS_FEATURES = {
    "other_street": 0,
    "no_address": 1,
    "address_likeness": 0,
    "same_door": 0,
}
# Features of a name-only match: different streets and no shared phone or site.
_NAME_ONLY_FEATURES = {**_DIFFERENT_STREET_FEATURES, **_NO_CONTACT_FEATURES}
# A similarity percentage that even identical names cannot reach.
_UNREACHABLE_SIMILARITY = 101


def candidate_pairs(
    companies: DataFrame,
    namesakes: bool = True,
    matcher: learning.PairClassifier | None = None,
) -> DataFrame:
    """Return ``left_id`` and ``right_id`` for listings with similar names and a shared blocking key.

    Listings are blocked by city, phone, site or name tokens. The name similarity join is exact, so
    no pair is missed in large cities or for common names. Duplicates with the same entity key and
    comparison columns are represented by the one with the lowest id.

    Most pairs with a common name are name-only matches. If ``namesakes`` is false, blocking by city
    or name tokens also requires a shared street, unless a listing has no street. If a ``matcher``
    is given, names must also be similar enough for it to match the pair, given its other features.
    """
    listings = spool(_listings_with_blocking_keys(companies), **COMPRESSION_OPTIONS)
    street_tokens = listings.withColumn("word", F.explode("streets"))
    street_keys = spool(_street_blocking_keys(street_tokens))
    street_tokens = street_tokens.withColumn("spelling", F.xxhash64("word"))
    street_listings = skew.lookup(
        street_tokens, street_keys, ["spelling"], ["id"], "inner"
    )

    def assign_blocks(
        df: DataFrame,
        location_sql: str,
        is_query_sql: str,
        known_features: Mapping[str, int],
    ) -> DataFrame:
        def min_similarity(**extra_features: int) -> Column:
            feature_sets = (
                {**known_features, **contact_features, **extra_features}
                for contact_features in _BLOCKING_KEY_FEATURES.values()
            )
            thresholds = [
                _min_name_similarity(matcher, namesakes, features)
                for features in feature_sets
            ]
            return F.get(F.lit(thresholds), "kind")

        return (
            df.select("*", F.posexplode("shared").alias("kind", "value"))
            .withColumns(
                {
                    "least": min_similarity(),
                    "least_if_unlike": min_similarity(other_category=1),
                }
            )
            .filter(f"value IS NOT NULL AND least < {_UNREACHABLE_SIMILARITY}")
            .selectExpr(
                *listings.drop("streets", "shared").columns,
                *(
                    "category_id AS trait",
                    "least",
                    "least_if_unlike",
                    f"{is_query_sql} AS sought",
                ),
                f"xxhash64(kind, value, {location_sql}) AS block",
            )
        )

    # Pairs with no shared street fall into one of these blocks, with at least one as a query row.
    fallback_blocks = [
        (
            listings.filter("array_size(streets) > 0"),
            "'apart'",
            "true",
            _DIFFERENT_STREET_FEATURES,
        ),
        (
            listings.filter("streets IS NOT NULL"),
            "'no street'",
            "array_size(streets) = 0",
            _SAME_STREET_FEATURES,
        ),
        (listings, "'no address'", "streets IS NULL", _NO_ADDRESS_FEATURES),
    ]
    block_members = assign_blocks(
        street_listings, "street", "true", _SAME_STREET_FEATURES
    )
    for df, location_sql, is_query_sql, address_features in fallback_blocks:
        # Few of these pairs have equal review counts, and the rest need much higher name similarity.
        for same_reviews, block_sql in enumerate(
            [location_sql, f"{location_sql}, true, reviews_count"]
        ):
            block_members = block_members.union(
                assign_blocks(
                    df,
                    block_sql,
                    is_query_sql,
                    {**address_features, "same_reviews": same_reviews},
                )
            )
    return skew.force_repartition(
        find_similar_pairs(block_members, listings), "left_id", "right_id"
    ).distinct()


def _listings_with_blocking_keys(companies: DataFrame) -> DataFrame:
    """Return distinct listings with their name key (``text``), ``streets`` and blocking keys.

    ``shared`` holds a hash, or null, for each key type in ``_BLOCKING_KEY_FEATURES``. ``streets``
    is null when the address is missing.
    """
    name_tokens = F.array_except(words(F.col("name")), F.lit(list(LEGAL_FORMS)))
    blocking_keys = {
        "city": F.expr("string(city_id)"),
        "words": empty_to_null(F.array_join(F.sort_array(name_tokens), "")),
        "phone": F.expr("right(phone_norm, 10)"),
        "site": F.col("site_key"),
        "contacts": F.expr("concat(right(phone_norm, 10), ' ', site_key)"),
    }
    key_hashes = F.transform(
        F.array(*(blocking_keys[key_type] for key_type in _BLOCKING_KEY_FEATURES)),
        lambda value: F.when(value.isNotNull(), F.xxhash64(value)),
    )
    return with_bigram_masks(
        companies.filter("dedup_key IS NOT NULL")
        .groupBy("dedup_key", *_COMPARISON_COLUMNS)
        .agg(F.min("id").alias("id"))
        .withColumn("text", once(name_key(F.col("name"))))
        .filter("length(text) >= 2")
        .withColumns(
            {"streets": learning.street_words(F.col("address")), "shared": key_hashes}
        )
        .select("id", "text", "category_id", "reviews_count", "streets", "shared")
    )


def _min_name_similarity(
    matcher: learning.PairClassifier | None,
    namesakes: bool,
    features: Mapping[str, int],
) -> int:
    """Return a name similarity, in percent, below which no pair with these features can match.

    The best score is monotonic in the similarity, so its maximum within each one-percent interval
    is at one of the endpoints.
    """
    if not namesakes and _NAME_ONLY_FEATURES.items() <= features.items():
        return _UNREACHABLE_SIMILARITY
    for percent in range(round(100 * MIN_NAME_SIMILARITY), 100):
        if matcher is None or any(
            matcher.best_score(name_likeness=endpoint / 100, **features)
            >= MIN_MATCH_SCORE
            for endpoint in (percent, percent + 1)
        ):
            return percent
    return _UNREACHABLE_SIMILARITY


def _street_blocking_keys(street_tokens: DataFrame) -> DataFrame:
    """Map each ``word``'s hash to a few ``street`` keys, so that words one typo apart share a key.

    Two such words become equal after deleting at most one character from each. Each deletion
    variant maps to the most frequent word that produces it, so a correctly spelled street keeps a
    single key. A window partition holds only the words within one insertion of its variant.
    """
    deletion_variants = (
        street_tokens.groupBy("word")
        .count()
        .selectExpr("*", "explode(sequence(1, length(word) + 1)) AS at")
        .selectExpr(
            "xxhash64(word) AS spelling",
            "count",
            "xxhash64(overlay(word PLACING '' FROM at FOR 1)) AS form",
        )
    )
    most_frequent_sql = (
        "max(struct(count, spelling)) OVER (PARTITION BY form) AS commonest"
    )
    street_keys = deletion_variants.selectExpr("spelling", most_frequent_sql)
    return street_keys.selectExpr("spelling", "commonest.spelling AS street").distinct()


def resolve_entities(companies: DataFrame, training_pairs: DataFrame) -> DataFrame:
    """Return each company's ``entity_id`` (the lowest id in its cluster) and ``entity_size``.

    ``companies`` must include match keys, and ``training_pairs`` holds labeled reviews. Companies
    with equal entity keys are always linked; candidate pairs are linked if the matcher trained on
    the reviews predicts a match. Only pairs that could reach the score threshold become candidates.
    """
    # Branches of a chain are all compared and often share a house number, so only the street
    # distinguishes them.
    training_features = materialize(
        learning.pair_features(training_pairs, companies, streets=True)
    )
    matcher = learning.PairClassifier.fit(training_features)
    allow_name_only = matcher.best_score(**_NAME_ONLY_FEATURES) >= MIN_MATCH_SCORE
    with scratch_space():
        candidates = materialize(candidate_pairs(companies, allow_name_only, matcher))
    pairs = learning.pair_features(candidates, companies, streets=True)
    candidate_features = pairs.withColumn("features", once(F.col("features")))
    matched = candidate_features.filter(matcher.score() >= MIN_MATCH_SCORE)
    entity_keys = companies.select("id", "dedup_key").filter("dedup_key IS NOT NULL")
    duplicates = skew.filter_duplicate_keys(
        entity_keys, ["dedup_key"], ["id"], F.expr("min(id) AS first")
    )
    edges = matched.select("left_id", "right_id").union(
        duplicates.select("id", "first")
    )
    aggregates = F.expr("min(id) AS least"), F.expr("count(*) AS size")
    members = connected_components(edges.toDF("a", "b")).toDF("id", "component")
    clusters = skew.with_group_aggregates(members, ["component"], ["id"], *aggregates)
    return companies.join(clusters, "id", "left").selectExpr(
        "id", "coalesce(least, id) AS entity_id", "coalesce(size, 1) AS entity_size"
    )


def reviewed_groups(reviews: DataFrame, companies: DataFrame) -> DataFrame:
    """Return ``group_id``, ``group_size`` and ``status`` for companies linked by confirmed reviews.

    The oldest member of a group is KEPT and supplies the group id; the others are RETIRED. If a
    review labels any two members as different companies, all members are DISPUTED instead.
    """
    labeled_pairs = reviews.filter("same_company IS NOT NULL AND left_id <> right_id")
    for id_column in ("left_id", "right_id"):
        labeled_pairs = labeled_pairs.join(
            companies.selectExpr(f"id AS {id_column}"), id_column, "semi"
        )
    labeled_pairs = materialize(labeled_pairs)
    edges = labeled_pairs.filter("same_company").selectExpr(
        "left_id AS a", "right_id AS b"
    )
    components = connected_components(edges).toDF("id", "component")

    non_matches = join_pair_labels(labeled_pairs.filter("NOT same_company"), components)
    disputed = non_matches.filter("left = right").selectExpr(
        "left AS component", "true AS disputed"
    )
    members = materialize(components.join(companies.select("id", "created_at"), "id"))
    groups = (
        members.groupBy("component")
        .agg(
            F.expr("min(struct(created_at, id)).id AS group_id"),
            F.expr("count(*) AS group_size"),
        )
        .join(disputed.distinct(), "component", "left")
    )
    status_sql = (
        "if(disputed, 'DISPUTED', if(id = group_id, 'KEPT', 'RETIRED')) AS status"
    )
    grouped = skew.lookup(members, groups, ["component"], ["id"])
    return grouped.selectExpr("id", "group_id", "group_size", status_sql)


def join_pair_labels(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join ``labels`` on both ids of each pair, adding them as ``left`` and ``right``."""
    for side in ("left", "right"):
        pairs = pairs.join(labels.toDF(f"{side}_id", side), f"{side}_id")
    return pairs
