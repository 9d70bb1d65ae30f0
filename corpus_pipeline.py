"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every stage passes through
columns other than ``doc_id``, ``text`` and ``source`` unchanged, and returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from featuresweep import folders
from featuresweep.llm import decontamination, mixing, near_dedup, quality, sharding
from featuresweep.llm.queries import N_SHARDS, SOURCE_WEIGHTS, read_documents
from featuresweep.scratch import new_scratch_path
from featuresweep.session import build_session
from featuresweep.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the base rules or the rules learned from ``labels``, including null and empty texts.

    Only the text is evaluated, so duplicate rows and rows with a null id get no special handling.
    """
    return quality.drop_low_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep all rows with the smallest id in each near-duplicate group. Rows with no words or no id are kept."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a ``benchmark`` item. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to two times to match the source weights. Null counts as its own source."""
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns. Each duplicate row gets its own slot."""
    return sharding.assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents`` and return the sharded corpus.

    Each stage is written as Parquet to ``<output>/<name>`` and read back for the next. A rerun with the
    same ``output`` resumes after the last completed stage. ``output`` defaults to a new shared scratch directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not folders.exists(spark, f"{output}/{name}"):
            with folders.temporary_folder(spark, output, "_writing") as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
                folders.move_if_absent(
                    spark, f"{staging_dir}/{name}", f"{output}/{name}"
                )
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    sharded_df = run(build_session(), arguments.data_dir, arguments.output)
    agg_exprs = count("*").alias("documents"), F.sum(sharding.text_size()).alias(
        "bytes"
    )
    sharded_df.groupBy("shard").agg(*agg_exprs).orderBy("shard").show(N_SHARDS)


if __name__ == "__main__":
    main()
