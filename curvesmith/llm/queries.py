"""The corpus operators applied to the tables of a folder, each as a function of (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvesmith.llm.filters import filter_audit
from curvesmith.llm.language import identify_language, language_prototypes
from curvesmith.llm.lines import drop_common_lines
from curvesmith.llm.mixing import interleave_sources
from curvesmith.llm.neardup import near_duplicates
from curvesmith.llm.neighbours import nearest
from curvesmith.llm.phrases import contamination
from curvesmith.llm.quality import score_quality
from curvesmith.llm.repeats import remove_repeats
from curvesmith.llm.tokencount import count_tokens
from curvesmith.llm.tokenfiles import read_tokens, write_tokens
from curvesmith.sources.workspace import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fold number that depends on the document's id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of the sources, each weighing the square root of its size."""
    return interleave_sources(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    found = identify_language(docs, language_prototypes(docs.where(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, read back as each document's place, length and checksum."""
    path = new_work_dir(spark, "tokens")
    write_tokens(_table(spark, data_dir, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 4,096 tokens."""
    return count_tokens(_table(spark, data_dir, "documents"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=4)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without passages of 400 bytes that stand elsewhere too."""
    cut = remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items."""
    return contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels of two thirds of them."""
    scored = score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(_fold(3) != 1))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without the lines that ten or more documents share."""
    cut = drop_common_lines(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language in every order in which they could run."""
    return filter_audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
