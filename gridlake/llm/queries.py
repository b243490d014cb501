"""Ready-to-run jobs over a folder of text tables, each taking ``(spark, data_dir)``.

They pass the tables ``documents``, ``benchmark``, ``embeddings`` and ``pages``
whole to the operators and report one narrow row for each input row.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import clustering, decontamination, html, importance, language, mixing, nearest, phrases, scoring, simhash, suffixes, treesearch, warc
from gridlake.session import run_folder
from gridlake.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, by the checksum of its id; 1 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(1))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, by word frequency and by a trained model; a tenth is held out."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    found = scoring.score_texts(docs, fold("doc_id", 10) != 0)
    return found.select("row.doc_id", (fold("row.doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document goes when 200-byte strings that occur elsewhere are removed."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes")
    return suffixes.remove_repeats(docs).select("row.doc_id", size, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at target weights takes."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text", "source")
    return mixing.mix(docs).select("row.doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector, searched exactly."""
    return nearest.top_k(_read(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html.main_text(_read(spark, data_dir, "pages", "page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    found = language.identify(_read(spark, data_dir, "documents", "doc_id", "text", "lang"), fold("doc_id", 3) != 1)
    return found.select("row.doc_id", (fold("row.doc_id", 3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near duplicates."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items every document quotes, and whether that contaminates it."""
    found = decontamination.contamination(_read(spark, data_dir, "documents", "doc_id", "text"), _read(spark, data_dir, "benchmark", "item_id", "text"))
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256")
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document goes when passages that an earlier one has are removed."""
    found = phrases.remove_repeated_passages(_read(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in WARC files and list what the files hold."""
    folder = run_folder(spark, "archives")
    records = warc.plan_records(_read(spark, data_dir, "pages", "page_id", "url", "html"))
    warc.write_archives(records, folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster after ten rounds of k-means with eight centroids, in whole numbers."""
    found = clustering.clusters(_read(spark, data_dir, "embeddings", "vec_id", "embedding"))
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256")
    return found.select("row.vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty vectors with the highest inner product for every twentieth vector, found in a tree."""
    return treesearch.search(_read(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw one document in twenty, those that read like the benchmark most likely."""
    docs, benchmark = _read(spark, data_dir, "documents", "doc_id", "text"), _read(spark, data_dir, "benchmark", "text")
    return importance.resample(docs, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
