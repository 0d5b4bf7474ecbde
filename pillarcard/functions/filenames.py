"""Column expressions that derive a delivery's directorate and output names from its file path."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pillarcard.functions.columns import as_column
from pillarcard.schema import REPAIRED_SUFFIX, REPORT_SUFFIX

_EXTENSION_PATTERN = r"\.(?<!\A\.)[^.]++\z"
_READABLE_PREFIX_PATTERN = "[A-Za-z0-9][A-Za-z0-9 ]{0,47}"


def file_name(path: Column | str = "source_path") -> Column:
    return F.substring_index(as_column(path), "/", -1)


def stem(path: Column | str = "source_path") -> Column:
    """Return the file name without its last extension. A leading or trailing dot is not an extension separator."""
    return F.regexp_replace(file_name(path), _EXTENSION_PATTERN, "")


def directorate(path: Column | str = "source_path") -> Column:
    """Extract the directorate from a file name. A repaired copy maps to the same directorate as its original."""
    name = file_name(path)
    # Fast path: almost all names have a single dot and no repaired suffix, so they can skip the regex.
    prefix = F.substring_index(name, ".", 1)
    is_simple = (
        (name == F.concat(prefix, F.lit(".xlsx")))
        & (prefix != "")
        & ~name.contains(REPAIRED_SUFFIX)
    )
    return F.when(is_simple, prefix).otherwise(
        F.regexp_replace(stem(path), REPAIRED_SUFFIX + r"\z", "")
    )


def repaired_file_name(path: Column | str = "source_path") -> Column:
    return F.concat(stem(path), F.lit(f"{REPAIRED_SUFFIX}.xlsx"))


def report_file_name(path: Column | str = "source_path") -> Column:
    return F.concat(stem(path), F.lit(f"{REPORT_SUFFIX}.xlsx"))


def storage_key(value: Column | str, hint: Column | None = None) -> Column:
    """Convert a string to a directory name that is valid on any file system.

    The name is a human-readable prefix followed by the MD5 hash of the full string, so values that differ
    only in case, padding or punctuation do not collide.
    """
    text = as_column(value)
    prefix = F.regexp_extract(
        text if hint is None else hint, _READABLE_PREFIX_PATTERN, 0
    )
    return F.replace(
        F.trim(F.concat(prefix, F.lit(" "), F.md5(text))), F.lit(" "), F.lit("-")
    )


def file_key(path: Column | str = "source_path") -> Column:
    """Return the output directory name for an input file."""
    return storage_key(path, hint=file_name(path))
