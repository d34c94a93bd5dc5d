"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm.decontamination import drop_contaminated
from parcelwise.llm.language_id import filter_known_languages, fit_language_profiles
from parcelwise.llm.near_dedup import drop_near_duplicates
from parcelwise.llm.piece_model import PieceModel
from parcelwise.llm.substring_dedup import remove_repeated_windows
from parcelwise.llm.tokenization import encode_pieces
from parcelwise.sources.published import OutputFolder
from parcelwise.sources.scratch import create_scratch_folder
from parcelwise.sources.tables import table_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in ``docs``."""
    return filter_known_languages(docs, fit_language_profiles(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Null and empty texts are kept unchanged.
    """
    deduped_df = remove_repeated_windows(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    is_unchanged = F.col("n_removed") == 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(length)
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(*(value.alias(name) for name, value in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    A null text has null ids and zero tokens, and counts as a successful round trip.
    """
    encoded_df = encode_pieces(docs, PieceModel.load(), verify=True)
    return encoded_df.withColumn(
        "n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output to Parquet for the next stage to read.

    Checkpoints in ``work_dir`` persist across applications, so a later run resumes after the last
    completed stage. The pipeline restarts from the beginning if any input file has changed.
    """
    checkpoint_dir = (
        f"{work_dir}/input-{_input_fingerprint(spark, sf_dir)}"
        if work_dir
        else create_scratch_folder(spark, "pipeline")
    )
    checkpoints = OutputFolder(spark, checkpoint_dir)
    completed = {version.number: version for version in checkpoints.versions()}
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        checkpoint = completed.get(stage_number) or checkpoints.publish(
            {name: stage(spark, docs, sf_dir)}, stage_number
        )
        docs = checkpoint.read(name)
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    table_paths = [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
