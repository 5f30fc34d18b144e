"""Column expressions shared by every job. All are built-in Spark SQL expressions (no Python UDFs)."""

from lexifact.functions.text import (
    bucket_of,
    cat_labels,
    first_tab_split,
    java_string_hash,
    tokenize,
)
from lexifact.functions.seeded import seeded_hash, seeded_uniform
from lexifact.functions.vectors import clamped_sigmoid, dot

__all__ = [
    "bucket_of",
    "cat_labels",
    "clamped_sigmoid",
    "dot",
    "first_tab_split",
    "java_string_hash",
    "seeded_hash",
    "seeded_uniform",
    "tokenize",
]
