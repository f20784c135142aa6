"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "Ünï ΟΔΟΣ İ é   😀 \x00 \x1c", "a" * 3_000]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with additional columns set to ``"extra"``."""
    return with_extra_columns(
        create_df(spark, rows, "doc_id long, text string"), *extra_cols
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in (*names, "a.b")})


def prose(seed: int, length: int, vocabulary: int = 5_000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "eatonirslu")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(length)
    ]


def reference_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
