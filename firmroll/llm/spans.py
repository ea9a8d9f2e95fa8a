"""Mask the text spans found by a scan. Offsets are 0-based code points, with an exclusive end."""

from __future__ import annotations

import codecs
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.binding import let
from firmroll.llm.bloom import update_by_id
from firmroll.llm.corpus import deduplicate_by_id
from firmroll.runtime import spool


def mask_spans(
    documents: DataFrame, spans: DataFrame, mask: str, length: str | None = None
) -> DataFrame:
    """Replace each span (``doc_id``, ``start``, ``end``) in the documents with ``mask``.

    Overlapping or adjacent spans are merged into one mask. The column named by ``length`` is set to
    the new length of each masked text. Other texts, including nulls, and all other columns are
    unchanged. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    span_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = "if(start <= reach, NULL, struct(coalesce(reach, 0) AS start, start AS end))"
    cuts = spool(
        spans.withColumn("reach", prev_max_end)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.expr(gap))).alias("gaps"),
            F.max("end").alias("rest"),
        )
    )
    return update_by_id(
        deduplicate_by_id(documents), cuts, partial(_apply_masks, mask, length)
    )


def _apply_masks(
    mask: str, length: str | None, documents: DataFrame, cuts: DataFrame
) -> DataFrame:
    """Rebuild each text from the ``gaps`` between its spans and the suffix starting at ``rest``."""

    def build_masked_text(encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        unmasked_segments = F.transform(
            "cuts.gaps", lambda gap: slice_text(gap["start"], gap["end"])
        )
        return F.concat_ws(
            mask, unmasked_segments, slice_text(F.col("cuts.rest"), F.length(text))
        )

    # Fixed-width UTF-32 allows constant-time indexing, whereas UTF-8 needs a scan from the start.
    text = F.col("documents.text")
    masked = F.when(F.isnull("cuts.rest"), text).otherwise(
        let(F.encode(text, "UTF-32"), build_masked_text)
    )
    join_condition = F.expr("documents.doc_id = cuts.doc_id")
    joined = documents.alias("documents").join(
        cuts.alias("cuts"), join_condition, "left"
    )
    row = F.struct("documents.*").withField("text", masked)
    rows = joined.select(row.alias("row"), "cuts.rest")
    if length:
        masked_length = F.length("row.text").cast(documents.schema[length].dataType)
        updated_length = F.when(F.isnull("rest"), F.col("row")[length]).otherwise(
            masked_length
        )
        rows = rows.withColumn("row", F.col("row").withField(length, updated_length))
    return rows.select("row.*")
