"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, location)`` and returns the documents it leaves,
with the same columns: first those that break the quality rules go, then all but
one of each class of near-duplicates, then those that repeat benchmark items;
personal data is masked in the rest, and the sources are mixed to their target
weights. The last stage repeats rows of sources that are read more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcert.llm import decontaminate, near_duplicates, personal_data, quality_rules, source_mix
from fleetcert.llm.columns import read
from fleetcert.sinks.storage import new_folder


def drop_poor(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    return decontaminate.keep_clean(docs, read(spark, location, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    return personal_data.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents as often as the mix reads them."""
    return source_mix.repeat(source_mix.mix(docs))


STAGES = [
    ("quality rules", drop_poor),
    ("near-duplicates", drop_copies),
    ("benchmark overlap", drop_contaminated),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is kept in the shared folder."""
    docs = read(spark, location, "documents")
    for _, stage in STAGES:
        folder = new_folder(spark, "corpus")
        stage(spark, docs, location).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
