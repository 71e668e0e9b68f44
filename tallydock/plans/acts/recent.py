"""Recent FBS and FBO acts in a single DataFrame of raw strings, for ad hoc lookups."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.defaults import AS_OF
from tallydock.functions.text import (
    FBS_DOCUMENT_NUMBER_PATTERN,
    document_number,
    trim_whitespace,
)
from tallydock.sources import acts
from tallydock.sources.documents import (
    ACT_CATEGORIES,
    filter_created_between,
    parse_documents,
)
from tallydock.sources.inputs import InputReader

RECENT_DAYS = 10

_LINE_POSITION_COLUMNS = [*acts.ACT_KEY, "workbook", "sheet_row"]


def collect_recent_acts(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = RECENT_DAYS
) -> DataFrame:
    """Return recent act lines for all accounts, excluding rows labelled as totals in the line number column."""
    lines = _get_recent_lines(
        InputReader(spark, data_dir), as_of, days, totals_in="num"
    )
    return lines.select(*_LINE_POSITION_COLUMNS, "document_number", *acts.LINE_HEADERS)


def collect_recent_dated_acts(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = RECENT_DAYS
) -> DataFrame:
    """Return recent act lines read as FBS, with the unparsed date, excluding rows labelled as totals in ``sticker``."""
    return _get_recent_lines(
        InputReader(spark, data_dir), as_of, days, totals_in="sticker"
    ).select(
        *_LINE_POSITION_COLUMNS,
        document_number("document", FBS_DOCUMENT_NUMBER_PATTERN).alias(
            "document_number"
        ),
        trim_whitespace(F.replace("date_text", F.lit(" г."))).alias("date_text"),
        *acts.LINE_HEADERS,
    )


def _get_recent_lines(
    inputs: InputReader, as_of: date, days: int, totals_in: str
) -> DataFrame:
    """Return the lines of the latest version of each act created from ``as_of - days`` through ``as_of``."""
    documents = parse_documents(inputs.read("document_responses"))
    recent = filter_created_between(
        documents, ACT_CATEGORIES, as_of - timedelta(days=days), as_of
    )
    latest = acts.get_ranked_workbooks(inputs.read("act_downloads"), recent).where(
        "is_latest"
    )
    return acts.lines(latest).where(~F.col(totals_in).eqNullSafe(acts.TOTALS_LABEL))
