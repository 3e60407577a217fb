"""New order tables that show the patterns measured in an exported one."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.config import OrderConfig
from kibble.functions.draws import key_hash, uniform
from kibble.functions.faults import fault_count, fault_flags
from kibble.functions.timeparts import plus_seconds, seasonal_adjust
from kibble.jobs.orders import dedup_order_export
from kibble.operators.assign import assign_dimension
from kibble.operators.keys import dense_ids
from kibble.operators.recurrence import repeat_chains
from kibble.sources.tables import ORDER_COLUMNS, read_table

CFG = OrderConfig()
WHAT = ["product_id", "product_name", "product_category", "price"]
WHEN = ["datetime", "qty", "payment_type", "payment_txn_success", "failure_reason"]
# Lines in a group of customers. A task holds one group at a time.
GROUP_LINES = 1 << 16


def split_chains(orders: DataFrame, every_days: int) -> DataFrame:
    """``orders`` with ``chain``, the first date of the repeat chain that a line belongs to, and
    ``chain_orders``, its number of dates; both NULL for a line outside of chains. Of several
    lines on one date of a chain, one belongs to it."""
    chains = repeat_chains(orders.where("product_id IS NOT NULL").withColumn("_date", F.to_date("datetime")), ["customer_id", "product_id"], "_date", every_days)
    chains = chains.toDF("_customer", "_product", "chain", "_last", "chain_orders")
    within = ((F.col("customer_id") == F.col("_customer")) & (F.col("product_id") == F.col("_product")) & F.to_date("datetime").between(F.col("chain"), F.col("_last"))
              & (F.datediff(F.to_date("datetime"), F.col("chain")) % every_days == 0))
    marked = orders.join(chains, within, "left").drop("_customer", "_product", "_last")
    first = F.row_number().over(Window.partitionBy("customer_id", "product_id", "chain", F.to_date("datetime")).orderBy("order_id")) == 1
    return marked.withColumn("_first", first).withColumns({c: F.when(F.col("_first"), F.col(c)) for c in ("chain", "chain_orders")}).drop("_first")


def _equal(keys: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of equal values as positions in ``keys`` and in the sorted ``ordered``."""
    first, last = np.searchsorted(ordered, keys, "left"), np.searchsorted(ordered, keys, "right")
    sizes = last - first
    of_key = np.repeat(np.arange(len(keys)), sizes)
    return of_key, np.arange(len(of_key)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)


def _draw(random: np.random.Generator, pool: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each of ``wanted``, the position of a random one among the equal values of ``pool``; -1 if there are none."""
    order = np.argsort(pool, kind="stable")
    first, last = np.searchsorted(pool, wanted, "left", sorter=order), np.searchsorted(pool, wanted, "right", sorter=order)
    pick = first + (random.random(len(wanted)) * (last - first)).astype(np.int64)
    return np.where(last > first, order[np.minimum(pick, len(order) - 1)], -1)


def _invent(lines: pa.Table, others: pa.Table, random: np.random.Generator) -> pa.Table:
    """Order lines of the invented people in ``others``, drawn from ``lines``, those of all customers of a group.

    Further rows of ``others`` hold the ``orders`` of one repeat chain each."""
    lines = lines.sort_by("order_id")
    people = others.filter(pc.is_valid(others["person"])).sort_by("person")
    chains = others.filter(pc.is_valid(others["order_id"])).sort_by("order_id")["orders"].combine_chunks()
    customers, model = lines["customer_id"].to_numpy(), people["customer_id"].to_numpy()
    country = pc.fill_null(lines["country"].combine_chunks().dictionary_encode().indices, -1).to_numpy(zero_copy_only=False)
    # A customer lives where the first order went.
    known, home = np.unique(customers, return_index=True)
    lives = country[home[np.searchsorted(known, customers)]]

    lengths = chains.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    chain = np.full(len(lines), -1)
    chain[np.searchsorted(lines["order_id"].to_numpy(), chains.flatten().to_numpy())] = np.repeat(np.arange(len(chains)), lengths)
    single = np.flatnonzero(chain < 0)
    single = single[np.argsort(customers[single], kind="stable")]
    person, at = _equal(model, customers[single])
    own = single[at]
    what = _draw(random, country[single], lives[own])
    what = np.where(what < 0, own, single[what]) if len(own) else own
    when = single[(random.random(len(own)) * len(single)).astype(np.int64)]

    chained = np.argsort(chain, kind="stable")[len(single) :]
    first = chained[np.cumsum(lengths) - lengths]
    kind = lives[first].astype(np.int64) * (lengths.max(initial=0) + 1) + lengths
    by_customer = np.argsort(customers[first], kind="stable")
    repeating, at = _equal(model, customers[first][by_customer])
    drawn, at = _equal(_draw(random, kind, kind[by_customer[at]]), chain[chained])

    person = np.concatenate([person, repeating[drawn]])
    what, when = np.concatenate([what, chained[at]]), np.concatenate([when, chained[at]])
    place = home[np.searchsorted(known, model)][person]
    return pa.table({"person": people["person"].take(person), "_slot": np.arange(len(person)), "customer_name": people["customer_name"].take(person),
                     **{c: lines[c].take(place) for c in ("city", "country")}, **{c: lines[c].take(what) for c in WHAT}, "_priced": lines["datetime"].take(what),
                     **{c: lines[c].take(when) for c in WHEN}})


def synthesize_like(orders: DataFrame, names: DataFrame, factor: float = 1.0, cfg: OrderConfig = CFG, group_lines: int = GROUP_LINES) -> DataFrame:
    """Order lines of ``factor`` times as many invented customers as ``orders`` (clean lines, one per order) has.

    Nothing is fixed beforehand. Each invented customer takes a place, a number of lines and a number of repeat chains
    from one real customer, and every real one serves equally often. All else is drawn: a line outside of chains gets its
    product from one line of that country and its time, quantity and payment from another line; a chain as
    a whole comes from any chain of that country and length. So shares, and what goes with
    what, follow the export, while no customer's own orders are kept together. Prices move with the
    seasonal markdown when a line changes its month.

    Customers are dealt at random into groups of about ``group_lines`` lines, and draws are made within a group. So
    the lines travel once to be drawn from and once to be numbered, whatever their number."""
    spark, seed = orders.sparkSession, cfg.seed
    groups = max(1, math.ceil(orders.count() / group_lines))
    group = F.pmod(key_hash(seed, "synthesis.group", "customer_id"), F.lit(groups)).alias("group")
    chains = split_chains(orders.select("order_id", "customer_id", "product_id", "datetime"), cfg.repeat_every_days).where("chain IS NOT NULL")
    chains = chains.groupBy("customer_id", "product_id", "chain").agg(F.min("order_id").alias("order_id"), F.collect_list("order_id").alias("orders"))

    people = dense_ids(orders.select("customer_id").distinct(), [key_hash(seed, "synthesis.order", "customer_id"), "customer_id"], "_index")
    count = people.count()
    wanted = round(factor * count)
    copies = F.floor((F.lit(wanted - 1) - F.col("_index")) / max(count, 1)).cast("int")
    people = people.where(copies >= 0).withColumn("_copy", F.explode(F.sequence(F.lit(0), copies)))
    people = people.select("customer_id", (F.col("_copy").cast("long") * count + F.col("_index")).alias("person"))
    people = assign_dimension(people, names.where(F.trim("name") != "").select("name"), seed, "synthesis.name", ["person"], ["name"]).withColumnRenamed("name", "customer_name")
    others = people.unionByName(chains.select("customer_id", "order_id", "orders"), allowMissingColumns=True)

    lines = orders.select("order_id", "customer_id", "city", "country", *WHAT, *WHEN)
    types = {f.name: f.dataType.simpleString() for f in lines.schema} | {"person": "long", "_slot": "long", "customer_name": "string", "_priced": "timestamp_ntz"}
    made = ["person", "_slot", "customer_name", "city", "country", *WHAT, "_priced", *WHEN]
    made = (lines.select("*", group).groupBy("group").cogroup(others.select("*", group).groupBy("group"))
            .applyInArrow(lambda key, mine, theirs: _invent(mine, theirs, np.random.default_rng([seed % (1 << 64), key[0].as_py()])), ", ".join(f"{c} {types[c]}" for c in made)))

    # The hour is measured; minute and second are drawn.
    time = plus_seconds(F.date_trunc("hour", "datetime").cast("timestamp_ntz"), F.floor(uniform(seed, "synthesis.second", "person", "_slot") * 3600))
    full_price = seasonal_adjust(F.col("price"), F.col("_priced"), cfg.markdown_months, 1 / cfg.markdown_factor)
    moved = F.month("datetime").isin(*cfg.markdown_months) != F.month("_priced").isin(*cfg.markdown_months)
    price = F.when(moved, seasonal_adjust(full_price, F.col("datetime"), cfg.markdown_months, cfg.markdown_factor)).otherwise(F.col("price"))
    table = made.withColumns({"price": price, "datetime": time}).drop("_priced")
    numbered = dense_ids(table, ["datetime", "person", "_slot"], "order_id")
    return numbered.withColumns({"customer_id": F.col("person"), "payment_txn_id": F.col("order_id"), "ecommerce_website_name": F.lit(cfg.site)}).select(*ORDER_COLUMNS)


def synthesize_orders_like_export(spark: SparkSession, base_dir: str, factor: float = 1.0, cfg: OrderConfig = CFG) -> DataFrame:
    """An invented order table with the patterns of the exported one, without its faults."""
    clean = dedup_order_export(spark, base_dir).where(fault_count(fault_flags()) == 0)
    return synthesize_like(clean, read_table(spark, base_dir, "person_names"), factor, cfg)
