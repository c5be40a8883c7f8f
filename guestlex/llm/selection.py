"""Filter documents by id without shuffling their text, regardless of the number of ids.

A small id set is broadcast. A large one is joined to the row addresses only, and each task that scans
a file split reads the match flags for that split from shared storage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.llm import tasks
from guestlex.llm.side_tables import RowAnnotations, make_addressable
from guestlex.operators.layout import fits_broadcast


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is in the materialized table ``ids``, with all columns.

    Duplicate rows are preserved, duplicate ids count once, and rows with a null id are dropped.
    """
    return _filter_by_membership(documents, ids.select("doc_id"), keep_listed=True)


def drop_rejected_ids(
    documents: DataFrame, find_rejected: Callable[[], DataFrame]
) -> DataFrame:
    """Drop the rows of ``documents`` whose id is null or returned by ``find_rejected``, keeping all columns.

    Only the rejected ids are retained; any intermediate results the callback materializes are cleaned up.
    """
    spark = documents.sparkSession
    rejected_dir = tasks.create_work_folder(spark, "rejected")
    with tasks.scratch(spark):
        rejected_ids = tasks.settle(find_rejected().select("doc_id"), rejected_dir)
    return _filter_by_membership(documents, rejected_ids, keep_listed=False)


def _filter_by_membership(
    documents: DataFrame, ids: DataFrame, keep_listed: bool
) -> DataFrame:
    documents = documents.filter(F.col("doc_id").isNotNull())
    ids = ids.toDF("listed")
    if fits_broadcast(ids):
        join_type = "left_semi" if keep_listed else "left_anti"
        return documents.join(
            F.broadcast(ids), documents["doc_id"] == ids["listed"], join_type
        )
    documents, address_cols = make_addressable(documents)
    matched = documents.select("doc_id", *address_cols).join(
        ids.distinct(), F.col("doc_id") == F.col("listed"), "left_semi"
    )
    match_flags = RowAnnotations(
        matched.withColumn("note", F.lit(True)).repartition("part")
    )
    flagged = documents.select(
        F.struct("*").alias("given"), match_flags.column(address_cols).alias("mark")
    )
    return flagged.filter(F.col("mark").isNotNull() == keep_listed).select("given.*")
