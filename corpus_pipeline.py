"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input schema. Rows with a null ``doc_id`` are dropped, rows are
deduplicated by ``doc_id``, extra columns may have any name, and empty input produces empty
output.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.llm.bloom import exclude_ids
from firmroll.llm.corpus import deduplicate_by_id, read_documents, read_table
from firmroll.llm.decontamination import find_contamination
from firmroll.llm.language_id import identify_languages, train_identifier
from firmroll.llm.near_duplicates import find_near_duplicate_groups
from firmroll.llm.packing import Tokenizer, pack_documents
from firmroll.llm.secret_scan import mask_secrets, scan_secrets
from firmroll.runtime import new_folder, scratch_space
from firmroll.session import build_session

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the ``lang`` labels.

    Unlabeled documents can still be kept. Texts that are null or contain no letters are dropped.
    If there is no labeled training data, log a warning and keep all documents.
    """
    identifier = train_identifier(docs)
    if not identifier.models:
        log.warning(
            "no document has both a lang and a letter, so none is dropped for its language"
        )
        return deduplicate_by_id(docs)
    return _drop_documents(
        docs, identify_languages(docs, identifier).filter("NOT accepted")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity, keeping the lowest ``doc_id`` and all null or empty texts."""
    return _drop_documents(docs, find_near_duplicate_groups(docs).filter("NOT kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain half of a ``benchmark`` item. Null and empty texts are kept."""
    return _drop_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, except widely copied examples, and update ``n_chars`` to match.

    No documents are dropped. Those with nothing to mask, including null texts, are unchanged.
    """
    return mask_secrets(docs, scan_secrets(docs), length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences. Null or empty text yields one end-of-text token."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed result.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage, which the next
    stage reads as its input.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_space():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _drop_documents(docs: DataFrame, docs_to_drop: DataFrame) -> DataFrame:
    return exclude_ids(deduplicate_by_id(docs), docs_to_drop)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder, arguments.output)
