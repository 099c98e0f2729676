"""Object-key and size helpers used by routing and by the listing reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MIB = 1048576


def file_extension(key: Column) -> Column:
    """Text after the last '.' of the whole key, case kept; a key without a dot is its own extension."""
    return F.substring_index(key, ".", -1)


def size_mb(size_bytes: Column) -> Column:
    """Size in MiB (bytes / 1,048,576), unrounded."""
    return size_bytes.cast("double") / F.lit(float(BYTES_PER_MIB))


def input_path(bucket: Column, key: Column, uri_prefix: str = "s3://") -> Column:
    """``<uri_prefix><bucket>/<key>`` with the key verbatim."""
    return F.concat(F.lit(uri_prefix), bucket, F.lit("/"), key)


def output_path(extension: Column, output_root: str = "cleaned") -> Column:
    """The per-extension output directory ``<output_root>/<extension>``."""
    return F.concat(F.lit(output_root.rstrip("/") + "/"), extension)


def decode_key(key: Column) -> Column:
    """Decode an announced key: '+' is a space and each %XX a byte, the bytes read as UTF-8."""
    return F.try_url_decode(key)


def top_prefix(key: Column) -> Column:
    """The key up to (not including) its first '/', or the whole key."""
    return F.substring_index(key, "/", 1)


def folder(key: Column) -> Column:
    """The key up to and including its last '/', or '' when it has none."""
    return F.regexp_extract(key, r"^(.*/)", 1)


def size_class(size_bytes: Column) -> Column:
    """-1 for an empty object, else the largest n with 2^n <= size, in exact integer maths."""
    # the binary text of a positive number has floor(log2 x) + 1 digits
    return (F.when(size_bytes == 0, F.lit(-1))
            .when(size_bytes > 0, F.length(F.bin(size_bytes)) - 1)
            .cast("int"))
