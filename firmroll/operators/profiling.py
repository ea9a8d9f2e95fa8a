"""Profiling of raw feed records to surface data quality issues before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.binding import once
from firmroll.functions.identity import is_company_id
from firmroll.functions.numbers import percent
from firmroll.functions.text import normalize
from firmroll.operators import cleaning
from firmroll.operators.directory import unpivot_contacts, with_contact_keys
from firmroll.operators.ordering import number_rows, top_n_per_group
from firmroll.operators.skew import filter_duplicate_keys
from firmroll.runtime import materialize
from firmroll.schemas import RECORD_FIELDS

# A HyperLogLog sketch of 2**14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14

_SKETCHES_PER_MERGE = 1000


def field_profiles(records: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each field's most frequent raw values, null count, distinct count and max length.

    A histogram of value frequencies determines which frequencies can reach the top ``top_n``,
    so the long tail of rare values is never sorted.
    """
    unpivoted = records.unpivot([], list(RECORD_FIELDS), "field", "value")
    counts = materialize(
        unpivoted.groupBy("field", "value").agg(F.expr("count(*) AS records"))
    )
    window = Window.partitionBy("field")
    top_freqs = (
        counts.groupBy("field", "records")
        .agg(
            F.expr("count(value) AS size"),
            F.expr("count_if(value IS NULL) * records AS nulls"),
            F.expr("max(length(value)) AS length"),
        )
        .select(
            "field",
            "records",
            F.sum("nulls").over(window).alias("nulls"),
            F.sum("size").over(window).alias("distinct_values"),
            F.max("length").over(window).alias("max_length"),
            (
                F.sum("size").over(window.orderBy(F.desc("records"))) - F.col("size")
            ).alias("ahead"),
        )
        .filter(F.col("ahead") < top_n)
    )
    # Safe to broadcast: each field has at most top_n frequencies left, plus one for nulls.
    candidates = counts.filter("value IS NOT NULL").join(
        F.broadcast(top_freqs), ["field", "records"]
    )
    return top_n_per_group(
        candidates, ["field"], [F.desc("records"), "value"], top_n
    ).selectExpr(
        "field",
        "position",
        "value",
        "records",
        "nulls",
        "distinct_values",
        "max_length",
    )


def constraint_violations(
    records: DataFrame, cities: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count the raw records that would violate each directory constraint, per file."""
    rows = records
    for field, dimension in (("city", cities), ("category", categories)):
        lookup_df = dimension.selectExpr(
            f"name AS {field}", f"true AS {field}_known"
        ).distinct()
        rows = rows.join(lookup_df, field, "left")

    rating = F.col("rating")
    reviews = F.col("reviews_count")
    is_valid_rating = rating.rlike(r"^0*(?:[0-4](?:\.[0-9]+)?|5(?:\.0+)?)\z")
    is_valid_count = reviews.rlike(r"^[0-9]+\z") & reviews.try_cast("int").isNotNull()
    violations = {
        "ID_FORMAT": F.col("id").isNull() | ~is_company_id(F.col("id")),
        "NAME_PRESENT": F.expr("name IS NULL OR trim(name) = ''"),
        "RATING_RANGE": (rating != "") & ~is_valid_rating,
        "REVIEWS_RANGE": (reviews != "") & ~is_valid_count,
        "CITY_KNOWN": F.expr("city <> '' AND city_known IS NULL"),
        "CATEGORY_KNOWN": F.expr("category <> '' AND category_known IS NULL"),
    }
    per_file = rows.groupBy("source_file").agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(id <> '') AS with_id"),
        *(F.count_if(condition).alias(rule) for rule, condition in violations.items()),
    )
    # An id that occurs once belongs to a single file. Counting those avoids a join on duplicate ids.
    unique_id_counts = (
        records.filter("id <> ''")
        .groupBy("id")
        .agg(F.expr("if(count(*) = 1, min(source_file), NULL) AS source_file"))
        .groupBy("source_file")
        .agg(F.expr("count(*) AS lone"))
    )
    return (
        per_file.join(unique_id_counts, "source_file", "left")
        .withColumn("ID_UNIQUE", F.expr("with_id - coalesce(lone, 0)"))
        .unpivot(
            ["source_file", "records"], ["ID_UNIQUE", *violations], "rule", "violations"
        )
        .select("source_file", "rule", "records", "violations")
    )


def city_spellings(records: DataFrame, city_aliases: DataFrame) -> DataFrame:
    """Count ``records`` per distinct ``city_raw``, cleaning each spelling only once."""
    counts = records.groupBy("city").agg(F.expr("count(*) AS records"))
    return cleaning.clean_cities(
        counts.withColumn("category", F.expr("string(NULL)")), city_aliases
    )


def spelling_variants(records: DataFrame, city_aliases: DataFrame) -> DataFrame:
    """For cities with several raw spellings, return each spelling's share of the city's records."""
    spellings = materialize(
        city_spellings(records, city_aliases).selectExpr(
            "city", "city_raw AS spelling", "records"
        )
    )
    return (
        filter_duplicate_keys(
            spellings, ["city"], ["spelling"], F.expr("sum(records) AS total")
        )
        .withColumnRenamed("group_size", "spellings")
        .withColumn("share_pct", percent(F.col("records"), F.col("total")))
        .withColumn("is_canonical", F.expr("spelling = city"))
        .drop("total")
    )


def rating_drift(records: DataFrame, companies: DataFrame) -> DataFrame:
    """Compare each file's ratings with the directory's by mean and Kolmogorov-Smirnov distance.

    The baseline histogram has one bin per possible rating and is passed as a scalar subquery. A
    file's empirical CDF is constant between its own ratings, so the maximum distance occurs at or
    just before one of them.
    """
    tenths = F.expr("int(rating * 10) AS tenths")
    bins = (
        companies.filter("rating IS NOT NULL")
        .groupBy(tenths)
        .agg(F.expr("count(*) AS size"))
    )
    baseline = bins.selectExpr("collect_list(struct(tenths, size))").scalar()

    def baseline_mean(expr: str) -> str:
        sum_sql = (
            f"aggregate(baseline, 0L, (total, bar) -> total + bar.size * ({expr}))"
        )
        return f"try_divide({sum_sql}, aggregate(baseline, 0L, (total, bar) -> total + bar.size))"

    file_window = Window.partitionBy("source_file")
    return (
        cleaning.clean_fields(
            records.groupBy("source_file", "rating").count(), ["rating"]
        )
        .groupBy("source_file", tenths)
        .agg(F.expr("sum(if(rating IS NULL, 0, count)) AS size"))
        .filter("size > 0")
        .withColumns(
            {
                "baseline": baseline,
                "rated": F.sum("size").over(file_window),
                "so_far": F.sum("size").over(file_window.orderBy("tenths")),
            }
        )
        .selectExpr(
            "*",
            f"{baseline_mean('bar.tenths')} / 10 AS expected",
            f"abs(so_far / rated - {baseline_mean('int(bar.tenths <= tenths)')}) AS at",
            f"abs((so_far - size) / rated - {baseline_mean('int(bar.tenths < tenths)')}) AS below",
        )
        .groupBy("source_file")
        .agg(
            F.expr("sum(size) AS rated"),
            F.expr("sum(tenths * size) / (10 * sum(size)) AS mean_rating"),
            F.expr("sum(tenths * size) / (10 * sum(size)) - max(expected) AS mean_gap"),
            F.expr("max(greatest(at, below)) AS ks_distance"),
        )
    )


def id_ranges(records: DataFrame, companies: DataFrame) -> DataFrame:
    """Find ranges of consecutive company numbers across the directory and the feeds.

    Uses gaps and islands: a number minus its row number counts the missing numbers below it. That
    count is constant within a range and increases by the gap size from one range to the next.
    """
    feed_ids = records.select(
        normalize(F.col("id")).alias("id"), F.lit(False).alias("stored")
    )
    digits = F.regexp_extract("id", r"^c_([0-9]{6,18})\z", 1)
    numbers = (
        feed_ids.union(companies.selectExpr("id", "true"))
        .select(once(digits).alias("digits"), "stored")
        .filter("digits <> ''")
        .groupBy(F.expr("bigint(digits) AS number"))
        .agg(
            F.expr("bool_or(stored) AS published"),
            F.expr("bool_or(NOT stored) AS delivered"),
        )
    )
    numbered, _ = number_rows(numbers, ["number"])
    ranges = numbered.groupBy(F.expr("number - position AS missing")).agg(
        F.expr("min(number) AS first_number"),
        F.expr("max(number) AS last_number"),
        F.expr("count_if(published) AS published"),
        F.expr("count_if(delivered) AS delivered"),
    )
    is_adjacent = F.expr(
        "run.first_number - run.missing = before.last_number - before.missing + 1"
    )
    return (
        ranges.alias("run")
        .join(ranges.alias("before"), is_adjacent, "left")
        .selectExpr(
            "run.* EXCEPT (missing)", "run.missing - before.missing AS gap_before"
        )
    )


def distinct_counts(cleaned: DataFrame) -> DataFrame:
    """Estimate distinct ids, entities, phones and sites per UTC arrival day and overall ("all").

    The overall estimates merge the daily sketches, so the records are read once.
    """
    metrics = {
        "ids": "id",
        "entities": "dedup_key",
        "phones": "phone_norm",
        "sites": "site_key",
    }
    day = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400))) AS day"
    )
    sketches = cleaned.groupBy(day).agg(
        F.expr("count(*) AS records"),
        *(
            F.hll_sketch_agg(column, _REGISTER_BITS).alias(name)
            for name, column in metrics.items()
        ),
    )
    daily = sketches.selectExpr(
        "string(day) AS period",
        "records",
        *(f"hll_sketch_estimate({n}) AS {n}" for n in metrics),
    )
    overall = sketches.selectExpr(
        "'all'",
        "coalesce(sum(records), 0)",
        *(f"hll_sketch_estimate(hll_union_agg({name}))" for name in metrics),
    )
    return daily.union(overall)


def frequent_contacts(records: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find phones and sites in at least ``min_support`` of the records with that contact type.

    Each task keeps a fixed-size frequent-items sketch, so no contact rows are shuffled. Counts are
    off by at most a quarter of ``min_support``; contacts with as little as half of ``min_support``
    may also appear.
    """
    cleaned = with_contact_keys(cleaning.clean_fields(records, ["site", "phone"]))
    # The sketch's error is at most 3.5 divided by the number of items that it tracks.
    max_items_tracked = round(4 * 3.5 / min_support)
    top_k = round(2 / min_support)
    return (
        unpivot_contacts(cleaned)
        # Sketches are merged in two stages, so that no task receives one from every other task.
        .groupBy(
            "kind",
            F.expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS neighbours"),
        )
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"approx_top_k_accumulate(contact, {max_items_tracked}) AS sketch"),
        )
        .groupBy("kind")
        .agg(
            F.expr("sum(total) AS total"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k}) AS leaders"
            ),
        )
        .selectExpr("kind", "total", "inline(leaders) AS (contact, records)")
        .filter(F.col("records") >= F.col("total") * min_support * 0.75)
        .drop("total")
    )
