"""Parse the JSON bodies of ingested responses against declared schemas.

Bodies are parsed once, before any shuffle, and only for the fields that the caller requests. The raw JSON,
which is most of the data, is therefore never shuffled.
"""

import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.times import start_of_day
from tallydock.operators.page_chains import CONDITIONS, ChainRules, trace_chains

# Entries are ordered by fetch time, then by their position in the body.
ARRIVAL_ORDER = ("response_id", "entry_no")

# The type for arrays where only the length is needed: the parser skips the contents of each element.
COUNT_ONLY_ARRAY_TYPE = "array<struct<unused int>>"

# Random sentinel keys that cannot collide with the contents of a response body.
_OPENING = uuid.uuid4().hex
_CLOSING = uuid.uuid4().hex

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


class Fields:
    """The schema of a JSON array's entries, mapping JSON field names to Spark types."""

    def __init__(self, types: Mapping[str, str]):
        self.types = dict(types)
        self.columns = {re.sub("(?=[A-Z])", "_", name).lower(): name for name in types}

    def only(self, columns: Collection[str] | None) -> "Fields":
        """Return the fields for the given snake-case columns, or all fields if ``columns`` is ``None``."""
        if columns is None:
            return self
        selected_names = {self.columns[column] for column in columns}
        return Fields(
            {
                name: data_type
                for name, data_type in self.types.items()
                if name in selected_names
            }
        )

    @property
    def list_type(self) -> str:
        return f"array<struct<{', '.join(f'{name} {data_type}' for name, data_type in self.types.items())}>>"


def split_by_fetch_day(responses: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    """Split responses into those fetched before ``day`` and those fetched on or after it."""
    is_before_day = F.col("fetched_at") < start_of_day(day)
    return responses.where(is_before_day), responses.where(~is_before_day)


def with_parsed_page(responses: DataFrame, schema: str) -> DataFrame:
    """Replace ``body`` with a parsed ``page`` column, which is null for invalid responses.

    A response is valid if its status is 200 and its body is exactly one complete JSON object.
    """
    parsed_df = _with_parsed_objects(
        responses, schema, F.expr("concat('[', body, ']')")
    )
    return parsed_df.withColumn(
        "page", F.expr("if(size(objects) = 1, objects[0], NULL)")
    ).drop("objects")


def with_parsed_pages(responses: DataFrame, schema: str) -> DataFrame:
    """Like ``with_parsed_page``, but add a ``pages`` array, since a reshipment body may be an array of objects."""
    flagged_df = responses.withColumn(
        "is_list", F.expr("endpoint = 'reshipments'") & F.col("body").rlike(r"\A\s*\[")
    )
    parsed_df = _with_parsed_objects(
        flagged_df, schema, F.expr("if(is_list, body, concat('[', body, ']'))")
    )
    is_valid = "(is_list OR size(objects) = 1) AND forall(objects, object -> object IS NOT NULL)"
    return parsed_df.withColumn("pages", F.expr(f"if({is_valid}, objects, NULL)")).drop(
        "objects", "is_list"
    )


def _with_parsed_objects(
    responses: DataFrame, schema: str, json_array: Column
) -> DataFrame:
    """Replace ``body`` with ``objects``, parsed from ``json_array`` if the status is 200 and the JSON is valid."""
    # Spark stops after the first JSON value and ignores trailing content. Wrap the body in an envelope to
    # detect this: the closing sentinel directly follows the opening one only if the body ends where it should.
    prefix = f'{{"objects":{{"{_OPENING}":'
    suffix = f',"{_CLOSING}":[]}},"closed":true}}'
    envelope = F.when(
        F.expr("http_status = 200"), F.concat(F.lit(prefix), json_array, F.lit(suffix))
    )
    syntax_schema = "closed boolean, corrupt string"
    parsed = F.from_json(
        envelope,
        f"objects map<string,array<struct<{schema}>>>, {syntax_schema}",
        _STRICT_JSON_OPTIONS,
    )
    is_envelope_intact = F.expr(
        f"parsed.closed AND map_keys(parsed.objects) = array('{_OPENING}', '{_CLOSING}')"
    )
    # Spark flags both type mismatches and syntax errors as corrupt records, so reparse flagged bodies
    # without the typed fields to distinguish the two.
    is_well_formed = F.from_json(envelope, syntax_schema, _STRICT_JSON_OPTIONS)[
        "corrupt"
    ].isNull()
    is_valid = is_envelope_intact.eqNullSafe(True) & (
        F.expr("parsed.corrupt IS NULL") | is_well_formed
    )
    objects = F.when(is_valid, F.col("parsed.objects")[_OPENING])
    return (
        responses.withColumn("parsed", parsed)
        .withColumn("objects", objects)
        .drop("body", "parsed")
    )


def parse_endpoint_pages(
    responses: DataFrame, endpoint: str, schema: str, *, distinct: bool = True
) -> DataFrame:
    """Return the HTTP 200 responses of a non-paginated endpoint, each with its parsed ``page``.

    Responses can be ingested more than once. Callers unaffected by duplicates, such as those that keep the
    latest entry per key, can pass ``distinct=False`` to skip deduplication and avoid a shuffle.
    """
    successful_responses = responses.where(
        f"endpoint = '{endpoint}' AND http_status = 200"
    )
    pages = with_parsed_page(successful_responses, schema)
    return pages.dropDuplicates(["response_id"]) if distinct else pages


def trace_endpoint_pagination(
    responses: DataFrame, endpoint: str, schema: str, rules: ChainRules
) -> DataFrame:
    """Return a paginated endpoint's deduplicated responses with ``page`` and the ``trace_chains`` columns."""
    endpoint_responses = responses.where(f"endpoint = '{endpoint}'")
    return trace_chains(
        with_parsed_page(endpoint_responses, schema), rules, sized_by=endpoint_responses
    )


def extract_paginated_records(
    responses: DataFrame, endpoint: str, fields: Fields, rules: ChainRules
) -> DataFrame:
    """Extract entries from all pages of ``endpoint``, accepted or not, with the ``CONDITIONS`` of ``rules``.

    A response without entries produces one row with a null ``entry_no``. This does not shuffle.
    """
    pages = with_parsed_page(
        responses.where(f"endpoint = '{endpoint}'"),
        f"{endpoint} {fields.list_type}, next bigint",
    )
    return entries(
        rules.recorded_in(pages),
        endpoint,
        fields,
        [*rules.keys, *CONDITIONS],
        having="readable",
    )


def entries(
    pages: DataFrame,
    path: str,
    fields: Fields,
    passthrough_columns: Sequence[str],
    having: str | None = None,
) -> DataFrame:
    """Explode the array at ``path`` in each page, keeping rows where ``having`` (default ``entry_no``) is not null.

    The output columns are ``response_id``, ``entry_no`` (the 1-based array position), the response's
    ``passthrough_columns``, and the entry's fields in snake case.
    """
    # With a non-outer explode, Spark would infer a non-empty filter that parses each body again.
    exploded_df = pages.selectExpr(
        "*", f"posexplode_outer(page.{path}) AS (entry_index, entry)"
    )
    return exploded_df.selectExpr(
        "response_id",
        "entry_index + 1 AS entry_no",
        *passthrough_columns,
        *(f"entry.{name} AS {column}" for column, name in fields.columns.items()),
    ).where(f"{having or 'entry_no'} IS NOT NULL")
