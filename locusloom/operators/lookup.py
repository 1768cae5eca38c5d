"""Enrichment of a user-supplied list from a large lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DecimalType, IntegralType

from locusloom.functions.sql import make_unique_names, identifier
from locusloom.runtime import broadcast_if_small, salted_join


def drop_array_columns(df: DataFrame) -> DataFrame:
    """Drop top-level array columns, which cannot be written to CSV."""
    return df.select(
        [identifier(f.name) for f in df.schema if not isinstance(f.dataType, ArrayType)]
    )


def lookup_join(
    left: DataFrame, lookup: DataFrame, left_key: str, lookup_key: str
) -> DataFrame:
    """Left-join ``left`` to ``lookup`` where ``left_key`` equals ``lookup_key``, keeping both key columns.

    Multiple matches produce multiple rows, and null keys never match. A numeric lookup key is compared by
    value, so ``7.0`` matches 7. Lookup columns whose names collide with ``left`` get the suffix ``_y``.

    A plain left join would shuffle the entire lookup table even for a small input, so a semi-join first
    filters it to the input's keys during the scan.
    """
    key_type = lookup.select(identifier(lookup_key)).schema[0].dataType
    if isinstance(key_type, IntegralType):
        key_type = DecimalType(38, 19)
    elif isinstance(key_type, DecimalType):
        key_type = DecimalType(38, 38 - key_type.precision + key_type.scale)
    lookup_columns = make_unique_names(lookup.columns, taken=left.columns, suffix="_y")
    (join_key,) = make_unique_names(["key"], taken=[*left.columns, *lookup_columns])

    def with_join_key(
        df: DataFrame, key_column: str, output_columns: list[str]
    ) -> DataFrame:
        return df.selectExpr(
            "*", f"try_cast({identifier(key_column)} AS {key_type.simpleString()})"
        ).toDF(*output_columns, join_key)

    keyed_left = with_join_key(left, left_key, left.columns)
    distinct_keys = broadcast_if_small(keyed_left.select(join_key).dropna().distinct())
    filtered_lookup = with_join_key(lookup, lookup_key, lookup_columns).join(
        distinct_keys, join_key, "left_semi"
    )
    return salted_join(
        keyed_left, filtered_lookup, [join_key], "left", spread_by="string(struct(*))"
    ).drop(join_key)
