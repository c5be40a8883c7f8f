"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory of stored tables,
from which it reads any other inputs. Every stage except the last preserves its input columns, regardless
of their names. All stages process texts without truncation and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlex import storage
from guestlex.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from guestlex.llm.queries import read_table, fit_toxicity_model_from_tables
from guestlex.llm.tasks import scratch, settle


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the stored labelled documents.

    Each text is scored by its most toxic passage, so length does not bias the result. Null and empty
    texts are kept, duplicate rows are kept or dropped together, and rows with a null id are dropped.
    """
    return toxicity.drop_toxic(docs, fit_toxicity_model_from_tables(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and recompute ``n_chars``.

    Each such line is kept only in the last document that contains it. This also strips lines from
    documents with five or more copies. The next stage could not detect the remnants as near-duplicates,
    so they are dropped here, along with any document that becomes empty. Texts that were already null or
    empty are kept, rows sharing an id count as one document, and rows with a null id pass through unchanged.
    """
    cleaned = line_dedup.without_repeated_lines(docs, keep="last", drop_remnants=True)
    return cleaned.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard threshold 0.8 on five-word shingles).

    Texts that are null or have no words never match and are kept. All duplicate rows of a retained id
    are kept, and rows with a null id are dropped.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited benchmark item anywhere in their text.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and rows with a null id
    are dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their ids, into sequences of 1,024 tokens.

    Long texts are split into as many chunks as needed, and a null or empty text yields only the end token.
    Duplicate rows are each packed, and rows with a null id are skipped.
    """
    return packing.pack_documents(docs, capacity=1024).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = None
    for name, stage in STAGES:
        previous_dir = output_dir
        output_dir = storage.create_session_folder(spark, name)
        with scratch(spark):
            docs = settle(stage(spark, docs, sf_dir), output_dir)
        if previous_dir:
            storage.remove_owned_folder(spark, previous_dir)
    return docs
