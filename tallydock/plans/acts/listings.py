"""Queries on the marketplace's document listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.sources import acts
from tallydock.sources.documents import (
    ACT_CATEGORIES,
    get_current_categories,
    parse_documents,
)
from tallydock.sources.inputs import InputReader


def document_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document in the raw list responses.

    Pagination ends at the first partial page, unparseable response, or server or network failure.
    """
    return parse_documents(InputReader(spark, data_dir).read("document_responses"))


def document_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document categories currently available for each account."""
    return get_current_categories(
        InputReader(spark, data_dir).read("document_responses")
    )


def missing_act_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed acts that have no readable download and need to be fetched again."""
    readable_workbooks = acts.extract_workbooks(
        acts.unpack(InputReader(spark, data_dir).read("act_downloads"))
    )
    return (
        document_list_rows(spark, data_dir)
        .where(F.col("category").isin(*ACT_CATEGORIES))
        .groupBy(*acts.ACT_KEY)
        .agg(
            F.count("*").alias("times_listed"),
            F.min("fetched_at").alias("first_listed_at"),
        )
        .join(
            readable_workbooks.select(*acts.ACT_KEY).distinct(),
            acts.ACT_KEY,
            "left_anti",
        )
    )
