"""Conversions between image ids, relative paths, stored file names and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Photos are stored at images/<image_id>.jpg, relative to the data folder.
PHOTO_FOLDER = "images"
PHOTO_SUFFIX = ".jpg"

_MAX_NAME_LENGTH = 200


def photo_path(image_id: Column) -> Column:
    """Return the photo path for an image id, or null for a null id. The id is not trimmed or escaped."""
    return F.concat(F.lit(f"{PHOTO_FOLDER}/"), image_id, F.lit(PHOTO_SUFFIX))


def is_photo_path(path: Column) -> Column:
    return path.startswith(f"{PHOTO_FOLDER}/") & path.endswith(PHOTO_SUFFIX)


def photo_id(path: Column) -> Column:
    """Extract the image id from a photo path."""
    prefix_length = len(PHOTO_FOLDER) + 1
    return F.substring(
        path, prefix_length + 1, F.length(path) - (prefix_length + len(PHOTO_SUFFIX))
    )


def percent_encode(path: Column) -> Column:
    """Percent-encode a path for use in a URL."""
    encoded = F.url_encode(path)
    for form_style, path_style in (("+", "%20"), ("*", "%2A"), ("%2F", "/")):
        encoded = F.replace(encoded, F.lit(form_style), F.lit(path_style))
    return encoded


def percent_decode(path: Column) -> Column:
    """Decode a path encoded by :func:`percent_encode`."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def build_url(base_url: str, path: Column) -> Column:
    return F.concat(F.lit(f"{base_url.rstrip('/')}/"), percent_encode(path))


def encode_file_name(path: Column) -> Column:
    """Encode any path as a file name that stays inside its parent folder and is visible to Spark's file listing.

    Ordinary paths are unchanged. Special characters are percent-encoded. Segments that are empty or start with a dot
    or an underscore are prefixed with ``+`` to prevent path traversal and hidden files. Segments too long for the file
    system are split into subfolders with the separator ``,/,``.
    """
    escaped = F.regexp_replace(percent_encode(path), r"(?<![^/])(?=[._/]|\z)", "+")
    return F.regexp_replace(escaped, f"([^/]{{{_MAX_NAME_LENGTH}}})(?=[^/])", "$1,/,")


def decode_file_name(name: Column) -> Column:
    """Recover the original path from a name encoded by :func:`encode_file_name`."""
    return F.url_decode(F.regexp_replace(name, r",/,|\+", ""))


def add_timestamp_prefix(timestamp: Column, path: Column) -> Column:
    """Append the timestamp to the path as epoch microseconds, so that a file's timestamp survives copying."""
    return F.concat(path, F.lit("_"), F.unix_micros(timestamp).cast("string"))


def split_timestamp_prefix(path: Column) -> tuple[Column, Column]:
    """Split a path built by :func:`add_timestamp_prefix` into the timestamp and the original path."""
    micros = F.substring_index(path, "_", -1)
    return F.timestamp_micros(micros.cast("bigint")), F.left(
        path, F.length(path) - F.length(micros) - 1
    )
