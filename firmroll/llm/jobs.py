"""Jobs that run each corpus operator on the tables in a directory, using production settings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.llm import (
    alignment,
    decontamination,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    perplexity,
    personal_data,
    prefix_trie,
    quality_rules,
    secret_scan,
    sharding,
    warc,
)
from firmroll.llm.corpus import read_documents, read_table
from firmroll.llm.personal_data_kinds import BASE_KINDS
from firmroll.llm.token_pairs import TokenizerPair
from firmroll.operators.ordering import concat_in_chunks
from firmroll.runtime import new_folder, spool


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    return sharding.shard_documents(
        read_table(spark, data_dir, "documents"), shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files, read them back, and return each page's record metadata.

    Fails if any record is corrupt.
    """
    output_dir = output_dir or new_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records = spool(
        warc.read_archives(warc.list_archives(spark, output_dir), payloads=False)
    )

    def extract_page_id(record_id_col: str) -> Column:
        return F.regexp_extract(record_id_col, f"<{warc.PAGE_URN}(.+)>", 1).cast("long")

    corruption_error = F.raise_error(F.concat_ws(" ", "error", "path", "offset"))
    integrity_check = F.when(F.col("error").isNull(), True).otherwise(corruption_error)
    return (
        warc.resolve_revisits(records)
        .filter(integrity_check)
        .select(
            extract_page_id("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            extract_page_id("refers_to").alias("refers_to"),
            "target_uri",
        )
    )


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a trigram model trained on good-quality ones not labelled as toxic."""
    trusted = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return perplexity.classify_by_perplexity(read_documents(spark, data_dir), trusted)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules to each document, with per-language thresholds certified on labels."""
    labels = read_table(spark, data_dir, "labels")
    verdicts = quality_rules.screen_by_rules(
        read_documents(spark, data_dir), labels
    ).verdicts
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    diagnostic_cols = ("broken_rules", "stratum", "level", "risk_bound")
    return verdicts.select(
        "doc_id", *metric_cols, "base_failed", "kept", *diagnostic_cols
    )


def list_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials detected in each document, with counts by verdict."""
    documents = read_documents(spark, data_dir)
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]
    findings = secret_scan.scan_secrets(documents)
    verdicts = ("live", "shared", "example", "placeholder")
    conditions = {f"n_{verdict}": F.col("verdict") == verdict for verdict in verdicts}
    reported = findings.withColumn("base", F.col("kind").isin(base_kinds))
    reported = reported.filter("base OR sensitive")
    return _build_span_report(
        documents, reported, base_kinds, ["start", "rank"], **conditions
    )


def flag_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    documents = read_documents(spark, data_dir)
    pairs = decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_documents(documents, pairs)


def pack_corpus(
    spark: SparkSession, data_dir: str, vocab: str | None = None
) -> DataFrame:
    """Pack all document tokens into sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(
        read_documents(spark, data_dir), packing.Tokenizer.load(vocab)
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` to evaluate accuracy."""
    documents = read_documents(spark, data_dir)
    held_out = F.expr("crc32(binary(string(doc_id))) % 4 = 2")
    model = language_id.train_identifier(documents.filter(~held_out))
    return language_id.identify_languages(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "accepted",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with at least 85% similarity."""
    method = near_duplicates.MinHash(percent=85)
    return near_duplicates.find_near_duplicate_groups(
        read_documents(spark, data_dir), method
    )


def list_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of personal data (PII) in each document."""
    documents = read_documents(spark, data_dir)
    spans = personal_data.find_personal_data(documents).spans
    base_kinds = [kind.name for kind in BASE_KINDS]
    return _build_span_report(documents, spans, base_kinds, ["rank", "kind", "start"])


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the first document containing it.

    Returns the line counts and a hash of the remaining text for each document.
    """
    return line_dedup.drop_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def list_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prefix trie of the conversations and return its nodes."""
    return describe_trie(
        prefix_trie.build_trie(read_table(spark, data_dir, "conversations"))
    )


def describe_trie(trie: prefix_trie.PrefixTrie) -> DataFrame:
    """Return each node with ``ends_sha256``, a hash of the IDs of the conversations ending there.

    The IDs are sorted ascending and comma-separated. They are concatenated in parallel, in chunks
    of bounded size. Partial SHA-256 hashes cannot be merged, so each node's chunks are then
    streamed through a single hasher in order.
    """
    node_keys = ["conv_id", "depth"]

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hash_node(key: tuple[int, int], chunks: Iterator[dict]) -> dict:
            hasher = hashlib.sha256(next(chunks)["ids"].encode())
            for chunk in chunks:
                hasher.update(f",{chunk['ids']}".encode())
            return {**dict(zip(node_keys, key)), "digest": hasher.hexdigest()}

        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (hash_node(*group) for group in groupby(rows, itemgetter(*node_keys)))
        while output_rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(output_rows)

    shared_nodes = trie.nodes.filter("n_convs > 1")
    members = trie.ends.filter("NOT single").withColumn(
        "ids", F.col("member").cast("string")
    )
    chunks = concat_in_chunks(members, node_keys, ["member"], {"ids": ","})
    sorted_chunks = chunks.repartition(*node_keys).sortWithinPartitions(
        *node_keys, "part"
    )
    digests = sorted_chunks.mapInArrow(
        hash_partition, "conv_id long, depth long, digest string"
    )
    fallback_hash = "sha2(if(n_convs = 1 AND n_children = 0, string(conv_id), ''), 256)"
    return (
        trie.nodes.filter("n_convs = 1")
        .unionByName(
            shared_nodes.join(digests, node_keys, "left"), allowMissingColumns=True
        )
        .selectExpr(
            *trie.nodes.columns, f"coalesce(digest, {fallback_hash}) AS ends_sha256"
        )
    )


def align_tokenizers(
    spark: SparkSession,
    data_dir: str,
    byte_level: str | None = None,
    piece_model: str | None = None,
) -> DataFrame:
    """Align two tokenizers on each document, returning link counts and a hash of token groups."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    pair = TokenizerPair.load(byte_level, piece_model)
    aligned = alignment.align_corpus(
        read_documents(spark, data_dir), pair, condense=hash_groups
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def _build_span_report(
    documents: DataFrame,
    spans: DataFrame,
    base_kinds: list[str],
    order: Sequence[str],
    **tallies: Column,
) -> DataFrame:
    """Report each document's base span counts by kind, base span hash, and all ``spans`` as text.

    ``order`` may include ``rank``, a kind's position in ``base_kinds``; other kinds sort last.
    ``tallies`` maps the names of additional count columns to the conditions they count.
    """
    kind_rank = F.nullif(F.array_position(F.lit(base_kinds), F.col("kind")), F.lit(0))
    entry = F.struct(*order, F.concat_ws(":", "kind", "start", "end").alias("label"))

    def concat_spans(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, entry)))["label"], ","
        )

    base = F.col("base")
    doc_ids = documents.select(F.col("doc_id").cast("long")).dropna().distinct()
    return (
        doc_ids.join(spans, "doc_id", "left")
        .withColumn("rank", F.coalesce(kind_rank, F.lit(len(base_kinds) + 1)))
        .groupBy("doc_id")
        .agg(
            *(
                F.count_if(base & (F.col("kind") == kind)).alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(concat_spans(base), 256).alias("base_sha256"),
            concat_spans(base.isNotNull()).alias("spans"),
            *(F.count_if(condition).alias(name) for name, condition in tallies.items()),
        )
    )


# DuckDB reference query that the tests compare dedup_lines against.

DEDUP_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
