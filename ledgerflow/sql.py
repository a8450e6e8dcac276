"""Reference SQL of the queries whose results can be stated in SQL.

Each statement is DuckDB SQL over the feeds registered as views under their
table names.  The statements live beside the operators they describe; this
module only gathers them by query name for the tests.
"""

from __future__ import annotations

from ledgerflow.operators import events, legs, positions, statement, transfers, unsettled, valuation
from ledgerflow.plans import jobs
from ledgerflow.sources import calendar

REFERENCE_SQL: dict[str, str] = {
    "daily_transfers": transfers.DAILY_TRANSFERS_SQL,
    "transfers_running_total": transfers.TRANSFERS_RUNNING_TOTAL_SQL,
    "transfers_year_to_date": transfers.TRANSFERS_YEAR_TO_DATE_SQL,
    "unsettled_cash": unsettled.UNSETTLED_CASH_SQL,
    "streamed_daily_transfers": transfers.DAILY_TRANSFERS_SQL,
    "restricted_balances": positions.RESTRICTED_BALANCES_SQL,
    "market_codes": positions.MARKET_CODES_SQL,
    "asset_classes": positions.ASSET_CLASSES_SQL,
    "normalize_derivatives": positions.NORMALIZE_DERIVATIVES_SQL,
    "normalize_spot": positions.NORMALIZE_SPOT_SQL,
    "position_feed_duplicates": positions.POSITION_FEED_DUPLICATES_SQL,
    "sync_positions": positions.SYNC_POSITIONS_SQL,
    "route_accounts": events.ROUTE_ACCOUNTS_SQL,
    "scope_accounts": events.SCOPE_ACCOUNTS_SQL,
    "unrouted_pool_events": events.UNROUTED_POOL_EVENTS_SQL,
    "canonical_security": events.CANONICAL_SECURITY_SQL,
    "booking_dates": events.BOOKING_DATES_SQL,
    "classify_events": events.CLASSIFY_EVENTS_SQL,
    "enrich_events": events.ENRICH_EVENTS_SQL,
    "unknown_codes_report": events.UNKNOWN_CODES_REPORT_SQL,
    "aggregate_fills": events.AGGREGATE_FILLS_SQL,
    "streamed_fill_aggregates": events.AGGREGATE_FILLS_SQL,
    "attach_close": events.ATTACH_CLOSE_SQL,
    "value_in_kind": events.VALUE_IN_KIND_SQL,
    "sequence_events": events.SEQUENCE_EVENTS_SQL,
    "daily_quotes": events.DAILY_QUOTES_SQL,
    "duplicate_quote_keys": events.DUPLICATE_QUOTE_KEYS_SQL,
    "events_on_closed_days": events.EVENTS_ON_CLOSED_DAYS_SQL,
    "events_missing_quote": events.EVENTS_MISSING_QUOTE_SQL,
    "trading_day_index": calendar.TRADING_DAY_INDEX_SQL,
    "trade_log_scan": jobs.TRADE_LOG_SCAN_SQL,
    "share_movements": legs.SHARE_MOVEMENTS_SQL,
    "etf_cash_legs": legs.ETF_CASH_LEGS_SQL,
    "dividend_income": legs.DIVIDEND_INCOME_SQL,
    "custody_fees": legs.CUSTODY_FEES_SQL,
    "classify_statement_lines": statement.CLASSIFY_STATEMENT_LINES_SQL,
    "statement_cash_pivot": statement.STATEMENT_CASH_PIVOT_SQL,
    "statement_positions": statement.STATEMENT_POSITIONS_SQL,
    "statement_daily": statement.STATEMENT_DAILY_SQL,
    "statement_pnl": statement.STATEMENT_PNL_SQL,
    "financing_pnl": statement.FINANCING_PNL_SQL,
    "basket_volumes": valuation.BASKET_VOLUMES_SQL,
    "basket_cash": valuation.BASKET_CASH_SQL,
    "cash_difference_check": valuation.CASH_DIFFERENCE_CHECK_SQL,
    "distinct_fair_prices": valuation.DISTINCT_FAIR_PRICES_SQL,
    "fair_price_conflicts": valuation.FAIR_PRICE_CONFLICTS_SQL,
}
