"""Queries that run the corpus operators on full stored tables, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlex import storage
from guestlex.llm import (
    decontamination,
    jaccard_join,
    language_id,
    learned_partitions,
    lexical_search,
    line_dedup,
    packing,
    pii,
    substring_dedup,
    top_k,
    toxicity,
    warc,
)
from guestlex.llm.pii_candidates import BASE_KINDS
from guestlex.llm.pii_examples import generate_synthetic_examples


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(storage.child(data_dir, f"{table}.parquet"))


def fit_toxicity_model_from_tables(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a three-grade toxicity model (clean, mild, severe) from the binary ``toxic`` column of ``labels``."""
    grades = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"), grades, toxic_grades=2
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document; return removal counts and a digest of the rest."""
    result = substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return result.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each chunk."""
    chunks = packing.pack_documents(
        read_table(spark, data_dir, "documents"), capacity=1024, end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document; return counts and a digest of the strict matches, plus all spans to redact."""
    documents = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return pii.redact_pii(
        documents, pii.fit_pii_model(generate_synthetic_examples(documents))
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in five or more documents, keeping the last; return counts and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents")
    return line_dedup.remove_repeated_lines(
        documents, min_chars=40, min_documents=5, keep="last"
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = language_id.identify_languages(
        documents, language_id.fit_language_filters(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic, along with its expected severity from 0 to 2."""
    return toxicity.predict_toxicity(
        read_table(spark, data_dir, "documents"),
        fit_toxicity_model_from_tables(spark, data_dir),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives with deduplicated payloads. A gap in an archive is an error."""
    archive_dir = storage.create_session_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    return (
        warc.salvage_archives(spark, archive_dir, with_payloads=False)
        .complete_records()
        .select(
            warc.extract_page_id("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            warc.extract_page_id("refers_to").alias("refers_to"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or edited copy of a benchmark item, and report the closest item."""
    return decontamination.flag_contaminated(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding, by inner product of the quantized vectors."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k.top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.rank_documents(
        documents, items, k=50, bm25=lexical_search.Bm25(k1_tenths=20, b_percent=50)
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product of every 20th embedding, probing its most likely partitions."""
    vectors = learned_partitions.filter_valid_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    index = learned_partitions.build_index(vectors)
    return learned_partitions.search(
        index, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )
