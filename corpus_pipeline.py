"""From raw documents to token files in five stages.

Each stage is a function of (spark, docs, sf_dir) whose result is written as Parquet and read
again as the next one's ``docs``. All but the last keep the columns of the documents table. Rows are
told apart by where they stand in the files, so repeated and missing ids do no harm. Every stage takes
an empty table and extra columns, which it passes on; NULL texts leave with the first stage.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvesmith.llm.language import UNKNOWN, identify_language, language_prototypes
from curvesmith.llm.mixing import interleave_sources
from curvesmith.llm.neardup import near_duplicates
from curvesmith.llm.phrases import contamination
from curvesmith.llm.storage import saved
from curvesmith.llm.tokenfiles import read_tokens, write_tokens
from curvesmith.sources.workspace import new_work_dir


def _stored(docs: DataFrame) -> DataFrame:
    """The documents as read straight from files, which tell where each row stands."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        return saved(docs, "documents")


def _with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of each row's own that is the same at every reading, and the key's name, which no column had."""
    key = "row_key"
    while key in docs.columns:
        key = f"_{key}"
    return _stored(docs).select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(key)), key


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without a text or without a letter. The others get their language where none is given.

    If no document names its language, none can be learnt, and all texts with a letter stay as they are.
    """
    rows, key = _with_row_keys(docs)
    found = identify_language(rows, language_prototypes(docs), key).withColumnRenamed("doc_id", key)
    nameless = rows.where(F.col("lang").isNull()).select(key, F.lit(True).alias("nameless"))
    rejected = (F.col("lang_pred") == UNKNOWN) & F.col("score").isNotNull()
    decided = found.join(nameless, key, "left").where(rejected | F.col("nameless")).select(
        key, rejected.alias("rejected"), F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred")).alias("named"))
    judged = rows.alias("d").join(decided.alias("f"), key, "left").where(~F.coalesce("f.rejected", F.lit(False)))
    return judged.select(*[F.coalesce("d.lang", "f.named").alias(c) if c == "lang" else F.col(f"d.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that of the smallest id, of each group that shares 80 per cent of its five-word shingles."""
    rows, key = _with_row_keys(docs)
    groups = near_duplicates(rows, id_col=key).select(F.col("doc_id").alias(key), "component_id")
    # Rows of equal ids are ordered by what they hold: their keys differ from run to run.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text", "lang", "source"), key)
    first = rows.select(key, order.alias("order")).join(groups, key).groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select(f"first.{key}"), key, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    rows, key = _with_row_keys(docs)
    leaks = contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=key).where("contaminated")
    return rows.join(leaks.select(F.col("doc_id").alias(key)), key, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that every source keeps its share all along: files and rows follow the mix."""
    rows, key = _with_row_keys(docs)
    places = interleave_sources(rows, id_col=key).select(F.col("doc_id").alias(key), F.struct("slot", "place").alias("mix_place"))
    mixed = rows.alias("d").join(places.alias("p"), key)
    return mixed.repartitionByRange("p.mix_place").sortWithinPartitions("p.mix_place").select(*[F.col(f"d.`{c}`") for c in docs.columns])


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in the order of the mix and return each document's place, length and checksum in them."""
    path = new_work_dir(spark, "tokens")
    write_tokens(_stored(docs), path, order_by=("_metadata.file_path", "_metadata.row_index"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_work_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
