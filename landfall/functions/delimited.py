"""Delimited lines as Spark's CSV parser reads them, for files whose lines are rows of a table.

The parser (``from_csv`` with only ``sep`` set) splits every physical line on its own, by the
same rules as ``spark.read.csv``: a field is quoted only when its first character is a double
quote, a backslash escapes a quote, and an empty field, quoted or not, is null. It wants a
schema, but files differ in their columns. So a line is parsed with as many text columns as its
file's header has, rounded up to a power of two to keep the number of different schemas small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMA = ","
TAB = "\t"

# the parser refuses a line with more fields; its own default is 20,480, which one junk line can exceed
MAX_COLUMNS = 100_000


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (files with CRLF endings keep it in each line)."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def has_text(line: Column) -> Column:
    """Whether the reader takes a line at all: it has a character above U+0020."""
    return line.rlike(r"[^\x00-\x20]")


def _by_separator(sep: Column, parse) -> Column:
    return F.when(sep == COMMA, parse(COMMA)).otherwise(parse(TAB))


def field_count(line: Column, sep: Column) -> Column:
    """How many fields a line has; ``sep`` is ',' or a tab."""
    def count(s: str) -> Column:
        options = {"sep": s, "singleVariantColumn": "v", "maxColumns": str(MAX_COLUMNS)}
        return F.size(F.try_variant_get(F.from_csv(line, "v variant", options)["v"], "$", "map<string,variant>"))
    return _by_separator(sep, count)


def width_class(fields: Column) -> Column:
    """The least power of two that is not below a number of fields."""
    return F.pow(F.lit(2), F.ceil(F.log2(fields))).cast("int")


def line_fields(line: Column, sep: Column, size: Column, widths: list[int]) -> Column:
    """The first ``size`` fields of a line, padded with nulls if it has fewer.

    ``widths`` lists every :func:`width_class` that ``size`` has.
    """
    def parse(width: int) -> Column:
        names = [f"c{i}" for i in range(width)]
        schema = ", ".join(f"{n} string" for n in names)

        def parsed(s: str) -> Column:
            row = F.from_csv(line, schema, {"sep": s, "maxColumns": str(MAX_COLUMNS)})
            # the parsed row is named once, in a lambda, so that it isn't parsed again for every field
            return F.transform(F.array(row), lambda r: F.array(*[r[n] for n in names]))[0]
        return _by_separator(sep, parsed)

    fields = F.lit(None).cast("array<string>")
    for width in sorted(widths, reverse=True):
        fields = F.when(size <= width, parse(width)).otherwise(fields)
    return F.slice(fields, F.lit(1), size)


def safe_column_names(names: Column) -> Column:
    """Column names the reader derives from a header's values.

    An empty name becomes ``_c<index>``; a name repeated in the header, compared without
    regard to case, gets its 0-based index appended; case is kept.
    """
    def name(v: Column, i: Column) -> Column:
        repeats = F.size(F.filter(names, lambda w: F.lower(w) == F.lower(v)))
        return (F.when(v.isNull(), F.concat(F.lit("_c"), i.cast("string")))
                .when(repeats > 1, F.concat(v, i.cast("string")))
                .otherwise(v))
    return F.transform(names, name)


def has_null(values: Column) -> Column:
    return F.exists(values, lambda v: v.isNull())


def quote_count(line: Column) -> Column:
    """Number of double quotes not preceded by a backslash."""
    return F.size(F.regexp_extract_all(line, F.lit(r'(?<!\\)"'), 0))


def written_value(value: Column) -> Column:
    """What a value reads back as after Spark's CSV writer: trimmed, and null once empty."""
    trimmed = F.regexp_replace(value, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.when(trimmed != "", trimmed)
