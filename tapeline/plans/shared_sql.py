"""DuckDB SQL fragments shared by several queries. All timestamps are timezone-naive UTC."""


def in_utc(*column_names: str) -> str:
    """Select timestamp columns as naive UTC, regardless of the connection's time zone."""
    return ", ".join(
        f'make_timestamp(epoch_us("{name}")) AS "{name}"' for name in column_names
    )


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO-8601 string to a UTC timestamp, or null if it is invalid."""
    datetime_pattern = (
        r"\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
    )
    pattern = rf"^({datetime_pattern})(?:Z|([+-])(\d\d):?(\d\d)?)?$"
    local_time, sign, hours, minutes = (
        f"regexp_extract({expr}, '{pattern}', {n})" for n in range(1, 5)
    )
    offset_minutes = (
        f"({sign} || '1')::INT * (('0' || {hours})::INT * 60 + ('0' || {minutes})::INT)"
    )
    return f"(try_cast({local_time} AS TIMESTAMP) - to_minutes({offset_minutes}))"


def is_json_object(expr: str) -> str:
    """Return a SQL predicate that checks for a strictly valid JSON object.

    DuckDB's parser accepts NaN, Infinity and trailing commas, so these are rejected explicitly.
    """
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    has_invalid_syntax = rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[]}}]')"
    return rf"json_valid({expr}) AND regexp_matches({expr}, '^\s*[{{]') AND NOT {has_invalid_syntax}"


ARRIVAL_ORDER = 'ingestion_time, kafka_timestamp, topic, "partition", "offset"'
KAFKA_POSITION = 'topic, "partition", "offset"'
WINDOW_START = "time_bucket(INTERVAL 15 MINUTE, trade_timestamp)"
WINDOW_BOUNDS = "window_start, window_start + INTERVAL 15 MINUTE AS window_end"

EXACT_PRICE = "price::DECIMAL(27, 6)"
TRADE_VALUE = f"round(sum({EXACT_PRICE} * quantity), 2)::DOUBLE"
METRICS = f"""
    sum(quantity)::BIGINT AS total_quantity,
    count(*) AS trade_count,
    (((sum({EXACT_PRICE}) * 1000000)::HUGEINT + 5000 * count(*)) // (10000 * count(*))) / 100
        AS avg_price,
    {TRADE_VALUE} AS total_trade_value"""

IS_VALID_EXCEPT_TIME = """
    trade_id IS NOT NULL AND trader_id IS NOT NULL AND isfinite(price) AND price > 0
    AND quantity > 0 AND side IN ('BUY', 'SELL') AND exchange IN ('NYSE', 'NASDAQ', 'BINANCE')"""
IS_VALID = f"coalesce({IS_VALID_EXCEPT_TIME} AND event_time <= ingestion_time, false)"

REJECTION_REASONS = """list_filter([
    CASE WHEN trade_id IS NULL THEN 'missing_trade_id' END,
    CASE WHEN trader_id IS NULL THEN 'missing_trader_id' END,
    CASE WHEN price IS NULL THEN 'invalid_price_type'
         WHEN price <= 0 OR NOT isfinite(price) THEN 'invalid_price_value' END,
    CASE WHEN quantity IS NULL THEN 'invalid_quantity_type'
         WHEN quantity <= 0 THEN 'invalid_quantity_value' END,
    CASE WHEN event_time IS NULL THEN 'invalid_trade_timestamp'
         WHEN event_time > ingestion_time THEN 'future_trade_timestamp' END,
    CASE WHEN side IS NULL OR side NOT IN ('BUY', 'SELL') THEN 'invalid_side' END,
    CASE WHEN exchange IS NULL OR exchange NOT IN ('NYSE', 'NASDAQ', 'BINANCE')
         THEN 'invalid_exchange' END
], lambda reason: reason IS NOT NULL)"""

# "flagged" adds event_time and is_valid to every Bronze row. "valid" and its deduplicated form,
# "firsts", use the Silver schema.
BRONZE_CTE = f"""
flat AS (
    SELECT data.trade_id, data.trader_id, data.symbol, data.price, data.quantity,
           data.trade_timestamp, data.ingestion_timestamp, data.exchange, data.side, data.broker,
           data.metadata.source, data.metadata.version,
           {KAFKA_POSITION}, {in_utc("kafka_timestamp", "ingestion_time")}
    FROM bronze_trades),
flagged AS (
    SELECT *, {parse_timestamp("trade_timestamp")} AS event_time, {IS_VALID} AS is_valid FROM flat),
valid AS (
    SELECT * EXCLUDE (event_time, is_valid) REPLACE (event_time AS trade_timestamp)
    FROM flagged WHERE is_valid),
firsts AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY {ARRIVAL_ORDER}) = 1)"""

SILVER_CTE = f"""
silver AS (
    SELECT * REPLACE ({in_utc("trade_timestamp", "kafka_timestamp", "ingestion_time")})
    FROM silver_trades),
listed AS (SELECT * FROM silver WHERE symbol IN (SELECT symbol FROM listed_symbols))"""

MESSAGES_CTE = f"""
messages AS (SELECT * REPLACE ({in_utc("timestamp")}) FROM topic_messages)"""


def delivered(trades_table: str, all_rows_table: str) -> str:
    """Build the CTEs "marks" (each daily run's watermark) and "delivered" (trades joined to it)."""
    return f"""
marks AS (
    SELECT delivery_date,
           (SELECT date_trunc('millisecond', max(trade_timestamp)) - INTERVAL 10 MINUTE
            FROM {trades_table} WHERE ingestion_time::DATE < delivery_date) AS watermark
    FROM (SELECT DISTINCT ingestion_time::DATE AS delivery_date FROM {all_rows_table})),
delivered AS (SELECT * FROM {trades_table} JOIN marks ON ingestion_time::DATE = delivery_date)"""
