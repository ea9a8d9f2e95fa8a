"""Line-level deduplication across documents, to remove menus, footers, licences and similar text.

Aggregations and joins use only 128-bit line hashes. The texts are scanned twice, once to hash their
lines and once to reassemble the remaining ones, so individual lines are never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.binding import let
from firmroll.llm.corpus import select_texts
from firmroll.operators import skew
from firmroll.runtime import spool


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_dropped`` per document.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. A normalized line with at least ``min_length`` code points that occurs in at
    least ``min_documents`` documents is dropped from all but the one with the lowest ``doc_id``,
    which keeps every copy. Duplicates within a document count once. All other lines keep their
    content and order.

    A null or empty text counts as one empty line, and a text whose lines are all dropped becomes
    empty. Null ids, duplicate rows, extra columns and empty tables follow the conventions of
    :mod:`firmroll.llm`.
    """
    texts = select_texts(documents)
    lines = F.split("text", "\n")
    hashes = F.transform(
        F.transform(lines, _strip_line), lambda line: _hash_line(line, min_length)
    )
    hashed = spool(texts.select("doc_id", hashes.alias("hashes")))

    # Deduplicating hashes per document allows a single count with map-side partial aggregation.
    duplicate_hashes = spool(
        hashed.select(
            "doc_id", F.explode_outer(F.array_distinct("hashes")).alias("hash")
        )
        .dropna()
        .groupBy("hash")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    line_hashes = hashed.selectExpr(
        "doc_id", "posexplode(hashes) AS (position, hash)"
    ).dropna()
    dropped_positions = spool(
        skew.lookup(
            line_hashes, duplicate_hashes, ["hash"], ["doc_id", "position"], "inner"
        )
        .filter("doc_id <> keeper")
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("dropped"))
    )

    def rebuild_text(all_lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: all_lines[position]), "\n"
        )

    text = F.when(F.isnull("dropped"), F.col("text")).otherwise(
        let(lines, rebuild_text)
    )
    # Dropped positions grow with the corpus, so never broadcast them. A shuffle hash join avoids
    # sorting the texts.
    return texts.join(dropped_positions.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id",
        text.alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.expr("bigint(coalesce(array_size(dropped), 0)) AS n_dropped"),
    )


def _strip_line(line: Column) -> Column:
    return F.btrim(line, F.lit(string.whitespace))


def _hash_line(line: Column, min_length: int) -> Column:
    """Hash a stripped line with A-Z lowercased, or return null if shorter than ``min_length``."""
    # lower() is much faster than translate() and gives the same result for ASCII-only lines.
    ascii_lower = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    key = F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        ascii_lower
    )
    return F.when(
        F.length(line) >= min_length, F.unhex(F.substring(F.sha2(key, 256), 1, 32))
    )
