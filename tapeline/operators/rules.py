"""Validation rules that trades must pass to enter Silver, for both batch and streaming input."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.functions.times import parse_iso
from tapeline.scaling.evaluation import with_pushdown_barrier
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.schemas.layers import EXCHANGES, PLACEHOLDER_TRADERS, SIDES

FUTURE_TRADE_REASON = "future_trade_timestamp"
REASON_SEPARATOR = ", "

Lookup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on a flattened trade. It may also reference the parsed ``event_time``.

    A null result counts as a failure, so every row is either valid or rejected. The reason is
    reported only if the prerequisite rule in ``requires`` passed. For example, a missing price
    is not also reported as out of range.
    """

    name: str
    condition: str
    reason: str
    requires: str | None = None


# Rule order determines the order of the reasons in ``dlq_reason``.
STANDARD_RULES = (
    Rule("trade_id_ok", "trade_id IS NOT NULL", "missing_trade_id"),
    Rule("trader_id_ok", "trader_id IS NOT NULL", "missing_trader_id"),
    Rule(
        "price_type_ok", "try_cast(price AS DOUBLE) IS NOT NULL", "invalid_price_type"
    ),
    Rule(
        "price_value_ok",
        "try_cast(price AS DOUBLE) > 0 AND try_cast(price AS DOUBLE) < double('Infinity')",
        "invalid_price_value",
        requires="price_type_ok",
    ),
    Rule(
        "quantity_type_ok",
        "try_cast(quantity AS INT) IS NOT NULL",
        "invalid_quantity_type",
    ),
    Rule(
        "quantity_value_ok",
        "try_cast(quantity AS INT) > 0",
        "invalid_quantity_value",
        requires="quantity_type_ok",
    ),
    Rule("timestamp_ok", "event_time IS NOT NULL", "invalid_trade_timestamp"),
    Rule(
        "not_future_ok",
        "event_time <= ingestion_time",
        FUTURE_TRADE_REASON,
        requires="timestamp_ok",
    ),
    Rule("side_ok", f"side IN {SIDES}", "invalid_side"),
    Rule("exchange_ok", f"exchange IN {EXCHANGES}", "invalid_exchange"),
)

LISTING_RULES = (
    Rule("symbol_ok", "_is_listed", "unlisted_symbol"),
    Rule(
        "real_trader_ok",
        f"trader_id NOT IN {PLACEHOLDER_TRADERS}",
        "placeholder_trader",
        requires="trader_id_ok",
    ),
)


@dataclass(frozen=True)
class Rules:
    """Validation rules for flattened trades. ``lookups`` run first to add any required columns."""

    rules: tuple[Rule, ...] = STANDARD_RULES
    lookups: tuple[Lookup, ...] = ()

    def plus(self, *rules: Rule, lookup: Lookup | None = None) -> Rules:
        """Return a new rule set with ``rules`` and the optional ``lookup`` appended."""
        return Rules(self.rules + rules, self.lookups + ((lookup,) if lookup else ()))

    def as_of(self, reference_time: Column) -> Rules:
        """Return a new rule set that checks for future timestamps against ``reference_time``."""
        rules = tuple(
            (
                replace(rule, condition="event_time <= _clock")
                if rule.reason == FUTURE_TRADE_REASON
                else rule
            )
            for rule in self.rules
        )
        return Rules(
            rules,
            (*self.lookups, lambda trades: trades.withColumn("_clock", reference_time)),
        )

    def flagged(self, trades: DataFrame) -> DataFrame:
        """Add ``event_time``, one boolean flag per rule, and ``is_valid``. Flags are never null."""
        for lookup in self.lookups:
            trades = lookup(trades)
        parsed = with_pushdown_barrier(
            trades, "event_time", parse_iso(F.col("trade_timestamp"))
        )
        flags = [
            f"coalesce({rule.condition}, false) AS {rule.name}" for rule in self.rules
        ]
        all_pass = " AND ".join(rule.name for rule in self.rules)
        return parsed.selectExpr("*", *flags).withColumn("is_valid", F.expr(all_pass))

    def reasons(self) -> Column:
        """Concatenate the rejection reasons for a ``flagged`` row. Empty for valid rows."""
        reason_cols = [
            F.when(
                F.expr(f"NOT {rule.name} AND {rule.requires or 'true'}"), rule.reason
            )
            for rule in self.rules
        ]
        return F.concat_ws(REASON_SEPARATOR, *reason_cols)

    def valid(self, trades: DataFrame) -> DataFrame:
        """Return trades that pass every rule, with timestamp and quantity cast to Silver types."""
        passed = self.flagged(trades).filter("is_valid")
        quantity = F.col("quantity").try_cast("int")
        typed_cols = {"trade_timestamp": F.col("event_time"), "quantity": quantity}
        return passed.withColumns(typed_cols).select(*trades.columns)

    def rejected(self, trades: DataFrame) -> DataFrame:
        """Return invalid trades unchanged, with all rejection reasons in ``dlq_reason``."""
        failed = self.flagged(trades).filter("NOT is_valid")
        return failed.select(*trades.columns, self.reasons().alias("dlq_reason"))


def with_listing_rules(rules: Rules, listed_symbols: DataFrame) -> Rules:
    """Extend ``rules`` to reject unlisted symbols and placeholder trader ids."""
    symbol_lookup = broadcast_if_small(
        listed_symbols.select("symbol", F.lit(True).alias("_is_listed"))
    )
    return rules.plus(
        *LISTING_RULES, lookup=lambda df: df.join(symbol_lookup, "symbol", "left")
    )


def flatten(bronze: DataFrame) -> DataFrame:
    """Recursively flatten the ``data`` struct into columns named after its leaf fields."""
    column_names = bronze.columns
    data_index = bronze.columns.index("data")
    leaf_paths = _leaf_paths("data", bronze.schema["data"].dataType)
    return bronze.select(
        *column_names[:data_index], *leaf_paths, *column_names[data_index + 1 :]
    )


def filter_listed_symbols(trades: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Return trades whose symbol exactly matches a listed symbol."""
    return trades.join(broadcast_if_small(listed_symbols), "symbol", "left_semi")


def _leaf_paths(parent: str, struct: StructType) -> Iterator[str]:
    for field in struct:
        path = f"{parent}.{field.name}"
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(path, field.dataType)
        else:
            yield path
