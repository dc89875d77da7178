"""Expressions over file keys: base name, stem, extension, predicates, joining."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def basename(path: Column) -> Column:
    """Text after the last '/', or the whole key when it has none."""
    return F.substring_index(path, "/", -1)


def path_segment(path: Column, position: int) -> Column:
    """The segment at a 1-based position, '' past the end."""
    return F.split_part(path, F.lit("/"), F.lit(position))


def stem(name: Column) -> Column:
    """The base name up to its first '.': 'a.v2.json' gives 'a'."""
    return F.substring_index(name, ".", 1)


def extension(name: Column) -> Column:
    """Text after the last '.', null when the name has no dot."""
    return F.when(name.contains("."), F.substring_index(name, ".", -1))


def join_path(prefix: Column, name: Column) -> Column:
    """prefix/name, adding the slash only when the prefix lacks one."""
    return F.when(prefix.endswith("/"), F.concat(prefix, name)).otherwise(
        F.concat(prefix, F.lit("/"), name)
    )


def glob_to_like(pattern: str) -> str:
    """A file-name glob with '*' wildcards as a SQL LIKE pattern (other characters literal)."""
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace("*", "%")


def name_matches(name: Column, pattern: str) -> Column:
    """Case-sensitive glob match where '*' stands for any text, including none."""
    return name.like(glob_to_like(pattern))
