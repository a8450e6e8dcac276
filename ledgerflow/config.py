"""Business configuration of the back office.

Account numbers, routes, calendar codes and statement labels are data, not
code: a deployment passes its own :class:`LedgerConfig`.  The defaults describe
the feeds this library ships examples for.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class LedgerConfig:
    # Account whose positions the ledger books directly.
    main_account: str = "300000000731"
    # Pooled account split into sub-accounts by security before booking.
    pooled_account: str = "700000000042"
    # Security -> sub-account routes of the pooled account.
    pool_routes: tuple[tuple[str, str], ...] = (
        ("510999", "700000000043"),
        ("159999", "700000000044"),
        ("511999", "700000000045"),
    )
    # Sub-accounts enabled as spot accounts; only these are booked.
    enabled_spot_accounts: tuple[str, ...] = ("700000000043", "700000000044")
    # Exchange calendar that defines trading days.
    calendar_code: str = "CHINA_EX"
    # Account of the valuation feed whose prices overlay the ledger.
    valuation_account: str = "910300000731"
    valuation_view: str = "2"
    valuation_status: str = "01"
    # Account of the external statement.
    statement_account: str = "0731600188"
    # Financing book account and asset class added to ledger P&L.
    financing_account: str = "CA0731"
    financing_class: str = "SPT_IBOR"
    # Statement categories excluded from ordinary business.
    excluded_categories: tuple[str, ...] = ("Bond repurchase", "Special business")
    # Fund types whose subscriptions and redemptions carry basket cash.
    fund_types: tuple[str, ...] = ("A3", "A8", "C2")
    # Settlement lag, in trading days, of cash differences per exchange.
    cash_diff_lag: tuple[tuple[str, int], ...] = (("0", 1), ("1", 2))
    # Exchange whose refunds book on their settlement date.
    refund_settle_exchange: str = "1"
    # Exchange and type whose substitution rows need a non-zero quantity.
    subst_exchange: str = "1"
    subst_type: str = "A8"
    # First day of the ledger (ISO date), which starts empty; None: whatever day is asked for.
    first_ledger_day: str | None = None
    # Load stamps of the position sync.
    position_seat: str = "GW"
    position_source: str = "GW"
    # "classic" keeps the established booking rules, quirks included;
    # "corrected" applies the opt-in fixes.
    semantics: str = "classic"

    def with_(self, **changes) -> "LedgerConfig":
        return replace(self, **changes)

    @property
    def routed_securities(self) -> tuple[str, ...]:
        return tuple(s for s, _ in self.pool_routes)

    @property
    def corrected(self) -> bool:
        return self.semantics == "corrected"


DEFAULT_CONFIG = LedgerConfig()


@dataclass(frozen=True)
class Range:
    """Inclusive date range as ISO strings."""

    start: str
    end: str

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(f"reversed date range {self.start} > {self.end}")


@dataclass(frozen=True)
class StatementLabels:
    """Literal labels of the external statement's cash lines."""

    etf_cash: str = "ETF Cash"
    sub_red_diff_memo: str = "EFXC-ETF Subscription/Redemption Cash Difference"
    cash_diff_memo: str = "ETF Cash Substitution, Cash Difference"
    refund_memo: str = "ETF Refund-"
    fee_summaries: tuple[str, ...] = ("ETF Subscription", "ETF Redemption", "Normal", "Other business")
    repo_summary: str = "Securities lending repurchase"
    repo_memo: str = "Treasury account repurchase"
    repo_category: str = "Bond repurchase"
    extra: dict = field(default_factory=dict)


DEFAULT_LABELS = StatementLabels()
