"""Assign dense surrogate ids to raw user keys, and contiguous indices to users and items."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tastegrid.functions.sizes import estimate_table_bytes
from tastegrid.operators.joins import join_lookup
from tastegrid.operators.ordering import NumberedTable, add_row_numbers
from tastegrid.session import map_concurrently

SIDES = ("user", "item")


class EncodedRatings(NamedTuple):
    ratings: DataFrame
    user_keys: DataFrame


class IndexedRatings(NamedTuple):
    ratings: DataFrame
    user_index: DataFrame
    item_index: DataFrame


def encode_users(cleaned: DataFrame) -> EncodedRatings:
    """Replace each `user_key` with its 1-based rank in UTF-8 byte order, and return the ratings and the mapping."""
    key_counts = cleaned.groupBy("user_key").agg(expr("count(*) AS n_rows"))
    users = add_row_numbers(key_counts, ["user_key"], "user_id")
    mapping = users.table.select("user_key", "user_id")
    encoded = join_lookup(
        cleaned, mapping, ["user_key"], users.n_bytes, key_counts=users.table
    )
    return EncodedRatings(encoded.select("user_id", "item_id", "rating"), mapping)


def apply_user_keys(cleaned: DataFrame, mapping: DataFrame) -> EncodedRatings:
    """Replace each `user_key` with its id from an existing `mapping`, which must contain every key."""
    encoded = join_lookup(cleaned, mapping, ["user_key"], estimate_table_bytes(mapping))
    return EncodedRatings(encoded.select("user_id", "item_id", "rating"), mapping)


def assign_new_user_ids(cleaned: DataFrame, mapping: DataFrame) -> NumberedTable:
    """Assign ids to the keys missing from `mapping`, in byte order, starting after its highest id."""
    max_id = mapping.agg(F.max("user_id")).first()[0] or 0
    new_keys = (
        cleaned.select("user_key").distinct().join(mapping, "user_key", "left_anti")
    )
    return add_row_numbers(new_keys, ["user_key"], "user_id", start=max_id + 1)


def build_id_index(df: DataFrame, side: str) -> NumberedTable:
    """Map each distinct `<side>_id` to a 0-based `<side>_idx` in numeric order."""
    return add_row_numbers(
        df.select(f"{side}_id").distinct(), [f"{side}_id"], f"{side}_idx", start=0
    )


def index_ratings(ratings: DataFrame) -> IndexedRatings:
    """Add `user_idx` and `item_idx` to every rating, and return the ratings with both index-to-id lookup tables."""
    users, items = map_concurrently(
        ratings.sparkSession, lambda side: build_id_index(ratings, side), SIDES
    )
    indexed = join_lookup(ratings, items.table, ["item_id"], items.n_bytes)
    indexed = join_lookup(indexed, users.table, ["user_id"], users.n_bytes)
    return IndexedRatings(
        indexed.select("user_id", "item_id", "user_idx", "item_idx", "rating"),
        users.table,
        items.table,
    )
