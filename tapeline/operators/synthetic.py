"""Synthetic trade generation at any scale, and realistic fault injection for any trade data.

Random values are seeded by a unique key column, so the same seed always produces the same rows.
All operators except ``with_duplicates`` also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.functions.draws import DeterministicRandom
from tapeline.functions.times import format_iso
from tapeline.scaling.evaluation import without_whole_stage_codegen
from tapeline.scaling.slices import Slices, rows_before, sum_before
from tapeline.schemas.avro import Field, trade_schema
from tapeline.schemas.layers import ARRIVAL_ORDER, EXCHANGES, FEED, FLAT_TRADE, SIDES

# Synthetic feed parameters. The symbols and brokers are fictional.
FIRST_TRADE_NUMBER = 100_000
NUM_TRADERS = 1000
NUM_HOT_TRADERS = 10
HOT_SHARE = 0.7
PRICE_RANGE = (100, 1000)
QUANTITY_RANGE = (1, 1000)
SYMBOLS = tuple(f"SYM{number:02d}" for number in range(1, 51))
BROKERS = ("Alderwick", "Brambleforth", "Cindervale", "Dunmarrow")
CHANNELS = ("mobile", "web", "api")

# Delays as (probability, min units, max units, seconds per unit). Other trades are not delayed.
DELAY_BANDS = ((0.25, 10, 60, 1), (0.10, 2, 5, 60), (0.05, 10, 15, 60))

# Probability of each duplicate kind, and the number of recent originals to sample from.
DUPLICATE_RATES = {"exact": 0.05, "amended": 0.05}
DUPLICATE_LOOKBACK = 100

# Defects as (probability, candidate fields), followed by the invalid values to inject.
DEFECTS = {
    "missing": (0.03, ("price", "quantity", "symbol", "trader_id")),
    "wrong_type": (0.03, ("price", "quantity", "trade_timestamp")),
    "nulled": (0.02, ("price", "quantity", "symbol")),
    "bad_symbol": (0.02, ("symbol",)),
}
INVALID_STRINGS = {"trade_timestamp": "INVALID_TIMESTAMP", "symbol": "INVALID_XYZ"}

MAX_SYMBOLS = 100_000
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def collect_symbol_choices(listed_symbols: DataFrame) -> list[str]:
    """Collect the symbols to sample from. The count is limited because they become a plan literal."""
    rows = listed_symbols.select("symbol").take(MAX_SYMBOLS + 1)
    if len(rows) > MAX_SYMBOLS:
        raise ValueError(f"can't draw from over {MAX_SYMBOLS} symbols")
    return [row.symbol for row in rows]


def generate_even_slots(
    spark: SparkSession, seq_range: range, rows_per_second: float, end_time: datetime
) -> DataFrame:
    """Generate one row per ``seq``, with evenly spaced ``sent_at`` values ending at ``end_time``."""
    micros_before_end = (
        (seq_range.stop - 1 - F.col("id")) * 1e6 / rows_per_second
    ).cast("long")
    sent_at = F.timestamp_micros(F.unix_micros(F.lit(end_time)) - micros_before_end)
    return (
        spark.range(seq_range.start, seq_range.stop)
        .select("id", sent_at)
        .toDF("seq", "sent_at")
    )


def generate_trades(
    slots: DataFrame, symbols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Generate one valid trade per input row. Each row needs a unique ``seq`` and a ``sent_at``.

    Trade ids are derived from ``seq`` because random ids would collide and look like duplicates.
    """
    rng = DeterministicRandom("seq", seed)
    return slots.select(
        "seq",
        F.concat(F.lit("TRD"), F.col("seq") + FIRST_TRADE_NUMBER).alias("trade_id"),
        skewed_trader(rng).alias("trader_id"),
        rng.one_of("symbol", sorted(symbols)).alias("symbol"),
        _random_price(rng, "price").alias("price"),
        rng.between("quantity", *QUANTITY_RANGE).alias("quantity"),
        F.col("sent_at").alias("trade_timestamp"),
        rng.one_of("exchange", EXCHANGES).alias("exchange"),
        rng.one_of("side", SIDES).alias("side"),
        rng.one_of("broker", BROKERS).alias("broker"),
        rng.one_of("source", CHANNELS).alias("source"),
        F.lit(1).alias("version"),
    )


def skewed_trader(
    rng: DeterministicRandom,
    hot_share: float = HOT_SHARE,
    num_hot: int = NUM_HOT_TRADERS,
    num_traders: int = NUM_TRADERS,
) -> Column:
    """Sample a trader id such as T0001, from the first ``num_hot`` with probability ``hot_share``."""
    trader_number = rng.by_chance(
        "heat",
        [(hot_share, rng.between("hot trader", 1, num_hot))],
        otherwise=rng.between("other trader", num_hot + 1, num_traders),
    )
    return F.concat(
        F.lit("T"),
        F.lpad(trader_number.cast("string"), max(4, len(str(num_traders))), "0"),
    )


def with_delays(trades: DataFrame, rng: DeterministicRandom) -> DataFrame:
    """Simulate late arrivals by shifting ``trade_timestamp`` back by a random ``delay_seconds``."""
    bands = [
        (probability, rng.between("delay", min_units, max_units) * unit_seconds)
        for probability, min_units, max_units, unit_seconds in DELAY_BANDS
    ]
    delayed = trades.withColumn("delay_seconds", rng.by_chance("band", bands, F.lit(0)))
    shifted_micros = (
        F.unix_micros("trade_timestamp")
        - F.col("delay_seconds").cast("long") * 1_000_000
    )
    return delayed.withColumn("trade_timestamp", F.timestamp_micros(shifted_micros))


def with_duplicates(
    trades: DataFrame,
    rng: DeterministicRandom,
    order: Sequence[str] = ARRIVAL_ORDER,
    sent_at: str = "kafka_timestamp",
) -> DataFrame:
    """Replace some trades with duplicates of recent originals, and label each row's ``kind``.

    A duplicate copies the original's trade fields and keeps its other columns. An amended
    duplicate also gets a new price and quantity, and uses its ``sent_at`` as the event time.

    Originals are indexed in ``order``. Each duplicate samples a recent preceding index, which
    places it in a small window partition with the original and its other duplicates.
    """
    kinds = [
        (probability, F.lit(kind)) for kind, probability in DUPLICATE_RATES.items()
    ]
    labelled = trades.withColumn(
        "kind", rng.by_chance("copy", kinds, F.lit("original"))
    )
    is_original = F.col("kind") == "original"
    prior_originals = F.col("_originals")
    indexed = Slices.cut(labelled, [], order).accumulate(
        rows_before("_row"), sum_before("_originals", is_original.cast("int"))
    )
    lookback_size = F.greatest(
        F.least(prior_originals, F.lit(DUPLICATE_LOOKBACK)), F.lit(1)
    )
    lookback_offset = rng.below("original", lookback_size)
    linked = indexed.withColumns(
        {
            "_number": F.when(is_original, prior_originals + 1).otherwise(
                prior_originals - lookback_offset
            ),
            # The first row has nothing to copy. If sampled as a duplicate, it becomes original 0.
            "kind": F.when(F.col("_row") == 0, "original").otherwise(F.col("kind")),
        }
    )
    duplicate_window = Window.partitionBy("_number").orderBy("_row")
    trade_fields = [name for name in trades.columns if name in FLAT_TRADE.names]
    amendments = {
        "price": _random_price(rng, "new price"),
        "quantity": rng.between("new quantity", *QUANTITY_RANGE),
        "trade_timestamp": F.col(sent_at),
    }
    replacements = {name: F.first(name).over(duplicate_window) for name in trade_fields}
    for name, amended in amendments.items():
        replacements[name] = F.when(F.col("kind") == "amended", amended).otherwise(
            replacements[name]
        )
    return linked.withColumns(replacements).select(*trades.columns, "kind")


def to_records_with_defects(trades: DataFrame, rng: DeterministicRandom) -> DataFrame:
    """Add a JSON ``record`` per flattened trade, with at most one ``defect`` in one ``field``."""
    outcomes = [
        (
            probability,
            F.struct(
                F.lit(defect).alias("defect"),
                rng.one_of("field", fields).alias("field"),
            ),
        )
        for defect, (probability, fields) in DEFECTS.items()
    ]
    no_defect = F.struct(
        F.lit("none").alias("defect"), F.lit(None).cast("string").alias("field")
    )
    labelled = trades.select(
        "*", F.inline(F.array(rng.by_chance("defect", outcomes, no_defect)))
    )
    trade = F.col("_trade")
    record = F.when(F.col("field").isNull(), F.to_json(trade, _KEEP_NULLS_OPTIONS))
    for defect, (_, fields) in DEFECTS.items():
        for name in fields:
            is_selected = (F.col("defect") == defect) & (F.col("field") == name)
            record = record.when(
                is_selected,
                F.to_json(_corrupt_field(trade, defect, name), _KEEP_NULLS_OPTIONS),
            )
    nested = _nest_columns(trade_schema()).withField(
        "trade_timestamp", format_iso("trade_timestamp")
    )
    serialized = labelled.withColumn("_trade", nested).withColumn(
        "record", without_whole_stage_codegen(record)
    )
    return serialized.drop("_trade")


def generate_faulty_feed(
    slots: DataFrame, symbols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Generate a raw record per ``seq`` and ``sent_at``, with skew, delays, duplicates and defects.

    Defects are injected last, so duplicates of the same trade can have different defects.
    """
    rng = DeterministicRandom("seq", seed)
    valid_trades = generate_trades(slots, symbols, seed).withColumns(
        {
            "sent_at": F.col("trade_timestamp"),
            "ingestion_timestamp": format_iso("trade_timestamp"),
        }
    )
    duplicated = with_duplicates(
        with_delays(valid_trades, rng), rng, order=["seq"], sent_at="sent_at"
    )
    return to_records_with_defects(duplicated, rng).select(*FEED.names)


def _random_price(rng: DeterministicRandom, salt: str) -> Column:
    low, high = PRICE_RANGE
    return rng.between(salt, low * 100, high * 100) / 100


def _nest_columns(field: Field) -> Column:
    """Nest flattened trade columns into structs that match the Avro schema."""
    if field.kind != "record":
        return F.col(field.name)
    return F.struct(*(_nest_columns(child).alias(child.name) for child in field.fields))


def _corrupt_field(trade: Column, defect: str, name: str) -> Column:
    if defect == "missing":
        return trade.dropFields(name)
    if defect == "nulled":
        return trade.withField(name, F.lit(None))
    invalid_value = (
        F.lit(INVALID_STRINGS[name])
        if name in INVALID_STRINGS
        else trade[name].cast("string")
    )
    return trade.withField(name, invalid_value)
