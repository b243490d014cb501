"""Prepare a training corpus: from raw documents to a mix of clean, distinct ones.

``run`` applies the stages in order. Each stage reads what the one before
wrote, so a lost executor or a restart never goes back further than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import decontamination, language, mixing, simhash, suffixes
from gridlake.llm.queries import fold
from gridlake.llm.shared import stored
from gridlake.session import use_small_batches
from gridlake.sources.tables import table_path


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the stored number of characters in line with an edited text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing labels."""
    use_small_batches(spark)
    return language.keep_identified(docs, fold("doc_id", 3) != 1)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    use_small_batches(spark)
    return simhash.deduplicate(docs)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur elsewhere out of every text."""
    use_small_batches(spark)
    return _counted(suffixes.without_repeats(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote the benchmark at length."""
    use_small_batches(spark)
    return decontamination.decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its target; ``taken`` counts their words in the mix."""
    found = mixing.mix(docs).where("taken > 0")
    return found.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in ("size", "taken")), "size", "taken")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", remove_repeated_strings),
    ("benchmark", drop_contaminated),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
