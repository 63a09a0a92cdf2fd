"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last preserve the input schema. Every stage's output is materialized to shared storage, so
losing an executor does not force completed stages to be recomputed.

Every stage can also run standalone, on texts of any length and with nulls in any column. Empty
input gives empty output. Extra columns pass through, except that sharding overwrites any whose
names collide with its output columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rxmill.llm import decontamination, jaccard_join, mixing, quality, recipe, sharding
from rxmill.llm.tables import read_documents, read_table
from rxmill.session import build_session
from rxmill.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% overlap of five-word shingles).

    Exact duplicate rows are removed too. Null and empty texts never match, so all are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage; null and empty texts are kept."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each language's target share of tokens.

    Null and empty texts have no tokens and are dropped. Duplicate rows are sampled equally often.
    """
    model = recipe.train_language_classifier(docs, read_table(spark, sf_dir, "labels"))
    return mixing.mix_documents(docs, model, recipe.LANGUAGE_WEIGHTS)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including nulls and duplicates, to shards of nearly equal byte size."""
    return sharding.assign_shards(docs, recipe.NUM_SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_to_targets),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory and return the sharded documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a corpus folder and write one folder for each shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the documents, benchmark and labels tables"
    )
    parser.add_argument("shards", help="a new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session(), args.corpus), args.shards)


if __name__ == "__main__":
    main()
