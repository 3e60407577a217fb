"""Customer plans: sample names, place them, give them ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.config import OrderConfig
from kibble.operators.assign import assign_dimension
from kibble.operators.keys import dense_ids, index_copies, row_key_columns
from kibble.operators.sampling import sample_n


def name_rows(names: DataFrame, name_col: str = "name") -> DataFrame:
    """Name rows as ``customer_name`` with a split-independent row key (repeated names are
    told apart by their copy number)."""
    renamed = names.select(F.col(name_col).alias("customer_name"))
    return index_copies(renamed, ["customer_name"])


def assign_locations(people: DataFrame, locations: DataFrame, seed: int, stream: str,
                     keys: list[str]) -> DataFrame:
    """Add ``city`` and ``country`` of one location drawn uniformly per row."""
    return assign_dimension(people, locations.select("city", "population", "country"), seed, stream,
                            keys, ["city", "country"])


def build_customers(names: DataFrame, locations: DataFrame, cfg: OrderConfig,
                    name_col: str = "name") -> DataFrame:
    """Up to ``customer_cap`` names sampled without replacement at rate cap / count, each
    with a uniformly drawn location and a unique dense ``customer_id``."""
    rows = name_rows(names, name_col)
    keys = row_key_columns()
    sampled = sample_n(rows, cfg.customer_cap, cfg.seed, "customers.sample", keys)
    placed = assign_locations(sampled, locations, cfg.seed, "customers.city", keys)
    numbered = dense_ids(placed, [F.col(k) for k in keys], "customer_id")
    return numbered.select("customer_name", "city", "country", "customer_id")
