"""Parse the documents and document categories that the marketplace lists for each account."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.times import utc_time
from tallydock.operators.page_chains import ChainRules
from tallydock.operators.picking import last_per_key
from tallydock.sources.responses import (
    Fields,
    trace_endpoint_pagination,
    parse_endpoint_pages,
    entries,
)

# Acceptance act categories: goods shipped from the seller's warehouse (FBS) or stored at the
# marketplace's warehouse (FBO).
FBS_ACT = "act-income-mp"
FBO_ACT = "act-income"
ACT_CATEGORIES = (FBO_ACT, FBS_ACT)

PAGE_SIZE = 50

DOCUMENT_FIELDS = Fields(
    {"serviceName": "string", "category": "string", "creationTime": "string"}
)
CATEGORY_FIELDS = Fields({"name": "string", "title": "string"})

LIST_PAGINATION_RULES = ChainRules(
    keys=("run_id", "account", "category", "begin_date", "end_date"),
    last_page=f"coalesce(array_size(page.data.documents), 0) < {PAGE_SIZE}",
    failure="(http_status = 200 AND page IS NULL) OR http_status = 0 OR http_status >= 500",
)


def parse_documents(responses_df: DataFrame) -> DataFrame:
    """Return one row per document from the list pages accepted by the pagination rules.

    ``doc_type`` is the requested category; ``category`` is the one reported on the document.
    """
    pages_df = trace_endpoint_pagination(
        responses_df,
        "list",
        f"data struct<documents {DOCUMENT_FIELDS.list_type}>",
        LIST_PAGINATION_RULES,
    )
    passthrough_cols = ["run_id", "account", "fetched_at", "category AS doc_type"]
    return entries(
        pages_df.where("kept"),
        "data.documents",
        DOCUMENT_FIELDS,
        passthrough_cols,
        having="service_name",
    ).select(
        "response_id",
        "entry_no",
        "run_id",
        "account",
        "fetched_at",
        "doc_type",
        "service_name",
        F.expr("concat(service_name, '.zip') AS document"),
        "category",
        utc_time(F.col("creation_time")).alias("created_at"),
    )


def filter_created_between(
    documents_df: DataFrame, categories: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Filter to documents in ``categories`` created within the inclusive date range, adding the date as ``day``."""
    dated_df = documents_df.withColumn("day", F.expr("cast(created_at AS date)"))
    return dated_df.where(
        F.col("category").isin(*categories) & F.col("day").between(start_date, end_date)
    )


def get_current_categories(responses_df: DataFrame) -> DataFrame:
    """Return the categories from each account's latest valid response, even if its list is empty."""
    pages_df = parse_endpoint_pages(
        responses_df,
        "categories",
        f"data struct<categories {CATEGORY_FIELDS.list_type}>",
        distinct=False,
    )
    latest_df = last_per_key(
        pages_df, ["account"], [F.col("page").isNotNull(), "response_id"]
    )
    return entries(latest_df, "data.categories", CATEGORY_FIELDS, ["account"]).select(
        "account", "entry_no", "name", "title"
    )
