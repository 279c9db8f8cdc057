"""Compare each query that has a SQL equivalent with its reference result from DuckDB."""

from __future__ import annotations

from tapeline.plans import (
    cleaning,
    ingestion,
    monitoring,
    publishing,
    traders,
    upkeep,
    windows,
)
from tests.support.comparing import assert_same_rows, run_duckdb_query
from tests.support.marks import parametrize_queries

REFERENCE_SQL = {
    publishing.contract_gate: publishing.SCHEMA_VIOLATIONS_SQL,
    publishing.contract_defaults: publishing.TYPED_RECORDS_SQL,
    publishing.feed_outcome_funnel: publishing.FEED_FUNNEL_SQL,
    publishing.reject_log_summary: publishing.ERROR_SUMMARY_SQL,
    ingestion.bronze_start_at_latest: ingestion.MESSAGES_AFTER_BACKLOG_SQL,
    cleaning.validation_flags: cleaning.VALIDATION_FLAGS_SQL,
    cleaning.silver_clean: cleaning.FIRST_VALID_TRADES_SQL,
    cleaning.silver_state_store_ids: cleaning.FIRST_VALID_TRADES_SQL,
    cleaning.silver_dead_letters: cleaning.DEAD_LETTERS_SQL,
    cleaning.silver_extra_rules: cleaning.UNLISTED_OR_ANONYMOUS_SQL,
    cleaning.null_trader_audit: cleaning.ROWS_WITHOUT_TRADER_SQL,
    cleaning.silver_restart_daily: cleaning.DAILY_SILVER_SQL,
    cleaning.silver_state_store_daily: cleaning.DAILY_SILVER_SQL,
    cleaning.silver_bounded_dedup: cleaning.BOUNDED_DEDUP_SQL,
    cleaning.late_trade_quarantine: cleaning.LATE_TRADES_SQL,
    cleaning.silver_row_accounting: cleaning.DAILY_OUTCOME_COUNTS_SQL,
    cleaning.silver_crash_recovery: cleaning.OUTPUT_RANGES_SQL,
    windows.gold_trader_metrics: windows.CLOSED_WINDOWS_SQL,
    windows.trader_sliding_metrics: windows.SLIDING_WINDOWS_SQL,
    windows.gold_restart_daily: windows.DAILY_GOLD_SQL,
    windows.gold_live_updates: windows.LATEST_UPDATES_SQL,
    windows.gold_late_loss: windows.WINDOW_LATE_DROPS_SQL,
    windows.gold_freshness: windows.WINDOW_FRESHNESS_SQL,
    windows.trader_sessions: windows.ENDED_SESSIONS_SQL,
    windows.symbol_candles: windows.CANDLES_SQL,
    windows.matched_trades: windows.MATCHED_PAIRS_SQL,
    upkeep.gold_backfill: upkeep.ALL_WINDOWS_SQL,
    upkeep.gold_restatement: upkeep.GOLD_CHANGES_SQL,
    upkeep.silver_upsert_amendments: upkeep.MERGED_TRADES_SQL,
    upkeep.silver_insert_new_trades: upkeep.UNKNOWN_TRADES_SQL,
    upkeep.dead_letter_replay: upkeep.REPLAY_OUTCOMES_SQL,
    upkeep.trade_version_history: upkeep.TRADE_VERSIONS_SQL,
    upkeep.trader_broker_history: upkeep.BROKER_PERIODS_SQL,
    upkeep.trade_fact_as_of: upkeep.TRADE_FACTS_SQL,
    upkeep.medallion_daily_close: upkeep.SETTLED_GOLD_SQL,
    traders.trader_daily_rollup: traders.DAILY_TRADER_METRICS_SQL,
    traders.top_traders_per_window: traders.TOP_TRADERS_SQL,
    traders.venue_totals: traders.DAILY_VENUE_METRICS_SQL,
    traders.trader_volume_spikes: traders.VOLUME_SPIKES_SQL,
    traders.gold_lineage_ranges: traders.LINEAGE_RANGES_SQL,
    traders.trader_dimension_current: traders.CURRENT_TRADERS_SQL,
    traders.trader_positions: traders.POSITIONS_SQL,
    traders.running_position: traders.RUNNING_POSITIONS_SQL,
    traders.fifo_realized_profit: traders.FIFO_PROFITS_SQL,
    traders.price_outliers: traders.OFF_MARKET_TRADES_SQL,
    traders.matched_trader_rings: traders.TRADER_RINGS_SQL,
    traders.matched_trade_counts: traders.MATCH_COUNTS_SQL,
    traders.daily_mark_to_market: traders.DAILY_VALUATIONS_SQL,
    monitoring.dead_letter_reason_counts: monitoring.REASON_SHARES_SQL,
    monitoring.source_quality_scorecard: monitoring.SENDER_SCORECARD_SQL,
    monitoring.duplicate_audit: monitoring.DUPLICATE_COUNTS_SQL,
    monitoring.watermark_what_if: monitoring.LATE_DROPS_BY_DELAY_SQL,
    monitoring.hot_trader_keys: monitoring.HOT_TRADERS_SQL,
    monitoring.partition_skew_report: monitoring.PARTITION_LOADS_SQL,
    monitoring.frame_census: monitoring.FRAME_COUNTS_SQL,
    monitoring.offset_gap_audit: monitoring.OFFSET_GAPS_SQL,
    monitoring.consumer_backlog: monitoring.BACKLOG_SQL,
}


@parametrize_queries(*REFERENCE_SQL)
def test_result_matches_reference_sql(query, capture, result, data_dirs):
    assert_same_rows(result, run_duckdb_query(REFERENCE_SQL[query], data_dirs[capture]))


@parametrize_queries(*REFERENCE_SQL, on=["odd"])
def test_every_query_returns_rows_on_edge_case_capture(result):
    assert result
