"""Column expressions for parsing and validating paths and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum file name length on common filesystems.
MAX_NAME_BYTES = 255


def last_segment(path: Column | str) -> Column:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def dirname(path: Column | str) -> Column:
    """Return the text before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(last_segment(path)) - 1)


def parent_folder_name(path: Column | str) -> Column:
    """Return the name of the immediate parent folder of ``path``, or null if there is none."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def folder_and_ancestors(folder: Column | str) -> Column:
    """Return a folder and all its ancestors, e.g. ``[/a, /a/b]`` for ``/a/b``."""
    segments = F.split(folder, "/")
    prefixes = F.transform(
        segments, lambda _, index: F.array_join(F.slice(segments, 1, index + 1), "/")
    )
    return F.array_remove(prefixes, "")


def is_usable_name(name: Column) -> Column:
    """Check whether a single path segment is a valid file name."""
    return ~name.isin("", ".", "..") & (F.octet_length(name) <= MAX_NAME_BYTES)


def is_safe_absolute_path(path: Column) -> Column:
    """Check that ``path`` is absolute and every segment is a valid name, which prevents path traversal."""
    return path.startswith("/") & F.forall(
        F.split(F.substr(path, F.lit(2)), "/"), is_usable_name
    )


def is_writable_target(path: Column) -> Column:
    """Check that ``path`` is writable under a root once normalized: no NUL byte, ``..`` or over-long segment."""
    as_bytes = F.decode(path.cast("binary"), "ISO-8859-1")
    is_too_long = (F.octet_length(path) > MAX_NAME_BYTES) & as_bytes.rlike(
        f"[^/]{{{MAX_NAME_BYTES + 1}}}"
    )
    return ~(
        path.contains("\0")
        | F.concat(F.lit("/"), path, F.lit("/")).contains("/../")
        | is_too_long
    )


def normalize_path(path: Column | str) -> Column:
    """Normalize ``path`` to an absolute path with no repeated slashes or ``.`` segments."""
    return F.regexp_replace(F.concat(F.lit("/"), path), r"/(?:\.?/)++", "/")


def decode_url_filename(url: Column | str) -> Column:
    """Extract a URL's file name, dropping the query and fragment and percent-decoding it once.

    Returns null if an escape is malformed or the bytes are not valid UTF-8. Plus signs are preserved.
    """
    segment = last_segment(F.regexp_extract(url, r"\A[^?#]*", 0))
    # The decoder replaces invalid bytes with U+FFFD, so mask existing U+FFFD characters before validating.
    masked = F.try_url_decode(F.regexp_replace(segment, "(?i)%EF%BF%BD|\ufffd", "_"))
    is_valid = ~segment.rlike("%(?![0-9A-Fa-f]{2})") & ~masked.contains("\ufffd")
    return F.when(
        is_valid, F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
    )


def is_safe_name(name: Column) -> Column:
    """Check that a decoded name is safe to store as is. Decoding can produce path separators and control characters."""
    return name.isNotNull() & is_usable_name(name) & ~name.rlike(r"[/\\\x00-\x1F]")
