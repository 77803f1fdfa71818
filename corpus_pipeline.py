"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also
contains the ``labels`` and ``benchmark`` tables. Stages preserve all input columns regardless of
name; only the last stage adds columns. Text is never truncated, and empty input gives empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from railhouse.llm.decontamination import drop_contaminated
from railhouse.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from railhouse.llm.near_duplicates import drop_near_duplicates
from railhouse.llm.quality import drop_low_quality
from railhouse.llm.queries import SHARDS, SOURCE_WEIGHTS, quality_model, read_table
from railhouse.llm.sharding import assign_shards, write_shards
from railhouse.operators.skew import spread
from railhouse.scratch import materialize_as_table
from railhouse.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored at least 0.3 by a model trained on the labels in ``sf_dir``.

    Rows are scored on text only, with null treated as empty. If there are no labels, keep all rows.
    """
    return drop_low_quality(spread(docs), quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster linked by 80% five-word shingle similarity.

    Rows with no words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values.

    Null and empty texts are kept. Rows with the same id, even null, are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts follow the source weights.

    A null source sorts last, and sources with no words are excluded. Rows with the same source and
    id are sampled the same number of times.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite a unique (``shard``, ``slot``) per row, including nulls and duplicates."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("target", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), options.tables), options.target)


if __name__ == "__main__":
    main()
