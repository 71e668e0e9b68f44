"""String expressions for extracting codes and numbers and for serializing collections."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the seller's product code in an article string and the act number in a document file name.
PRODUCT_CODE_PATTERN = r"wild[0-9]+"
DOCUMENT_NUMBER_PATTERN = r"([0-9]+)\.zip"
FBS_DOCUMENT_NUMBER_PATTERN = r"act-income-mp-([0-9]+)\.zip"

# All Unicode whitespace characters; U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` would leave tabs, newlines and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def extract_product_code(article: Column | str) -> Column:
    """Extract the first product code from an article string, or null if there is no match."""
    return F.regexp_substr(article, F.lit(PRODUCT_CODE_PATTERN))


def document_number(
    file_name: Column | str, pattern: str = DOCUMENT_NUMBER_PATTERN
) -> Column:
    """Extract the act number from a document file name, or null if there is no match."""
    return F.nullif(F.regexp_extract(file_name, pattern, 1), F.lit(""))


def list_text(items: Column | str) -> Column:
    """Serialize a string array in the stored tables' format, ``'a', 'b'``, removing all square brackets."""
    quote = F.lit("'")
    quoted = F.concat(quote, F.array_join(items, "', '", "None"), quote)
    without_brackets = F.replace(F.replace(quoted, F.lit("[")), F.lit("]"))
    return F.when(F.array_size(items) == 0, "").otherwise(without_brackets)


def flags_text(flags: Column | str) -> Column:
    """Serialize a map of flags in the stored tables' format: ``'isB2b': False, 'fragile': None``."""

    def format_entry(entry: Column) -> Column:
        flag = (
            F.when(entry["value"], "True")
            .when(~entry["value"], "False")
            .otherwise("None")
        )
        return F.concat(F.lit("'"), entry["key"], F.lit("': "), flag)

    return F.array_join(F.transform(F.map_entries(flags), format_entry), ", ")


def unescape_json_unicode(json_object: Column) -> Column:
    """Unescape surrogate pairs (such as emoji) in a JSON object string; Spark's parser escapes them."""
    reserialized = F.to_json(F.from_json(json_object, "map<string,variant>"))
    return F.coalesce(F.when(json_object.contains(r"\uD"), reserialized), json_object)
